"""Test the activity, team, calling and site reports on small inputs with hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from dialtally.incremental.site_backfill import weekly_site_scorecards
from dialtally.period import Period
from dialtally.plans import activity, calling_patterns, site_periods, sites, teams
from tests.comparing import assert_same_rows, get_executed_plan
from tests.hand_rows import (
    NO_SET,
    RENAMED_LOGINS,
    account,
    make_weekly_batch,
    make_call,
    make_export_files,
    march_date,
    state,
)

EDITED_AT = datetime(2024, 3, 26)


@pytest.fixture
def days(tables_of):
    """Build tables where Ada works on March 4, 10, 11 and 25, but not in the week of March 18."""
    return tables_of(
        call_log=[
            *(
                make_call(1, 4),
                make_call(2, 4, "OLD", None),
                make_call(3, 4, bonus=NO_SET),
                make_call(4, 11),
                make_call(5, 25),
            ),
            *(
                make_call(6, 4, "ben"),
                make_call(6, 4, "ben"),
                make_call(7, 11, "ben"),
                make_call(8, 11, "ben"),
            ),
            *(make_call(9, 4, None), make_call(10, "32 09:00:00")),
        ],
        agent_states=[
            state("ada", 4, "1:00:00", ready="1:00:00"),
            state("ada", 10, "0:08:24"),
        ],
        login_aliases=RENAMED_LOGINS,
    )


def test_daily_activity(spark, days):
    assert_same_rows(
        activity.agent_daily_activity(spark, days),
        [
            ("ada", march_date(4), 3, 2, 7200, 1.0),
            ("ada", march_date(10), 0, 0, 504, 0.0),
            ("ada", march_date(11), 1, 1, 0, None),
            ("ada", march_date(25), 1, 1, 0, None),
            ("ben", march_date(4), 2, 2, 0, None),
            ("ben", march_date(11), 2, 2, 0, None),
        ],
    )


def test_date_range_report_handles_overlaps_and_rounds_fourteen_hundredths_down(
    spark, days
):
    month = (march_date(1), march_date(31))
    period = (date(2024, 2, 12), march_date(24))
    assert_same_rows(
        activity.agent_date_range_report(spark, days),
        [
            (*month, "ada", 4, 2.14, 2.0, 2.0),
            (*month, "ben", 4, 0.0, 0.0, None),
            (*period, "ada", 3, 2.14, 2.0, 1.5),
            (*period, "ben", 4, 0.0, 0.0, None),
        ],
    )


def test_weekly_trend_allows_tied_ranks_and_has_null_deltas_after_missing_week(
    spark, days
):
    assert_same_rows(
        activity.weekly_agent_trend(spark, days),
        [
            ("ada", march_date(4), 2, 7704, 7200 / 7704, 1, None, None),
            ("ada", march_date(11), 1, 0, None, 2, -1, -1),
            ("ada", march_date(25), 1, 0, None, 1, None, None),
            ("ben", march_date(4), 2, 0, None, 1, None, None),
            ("ben", march_date(11), 2, 0, None, 1, 0, 0),
        ],
    )


def test_rolling_window_spans_seven_calendar_days(spark, days):
    assert_same_rows(
        activity.rolling_sets_per_hour(spark, days)
        .where("agent = 'ada'")
        .drop("agent"),
        [
            (march_date(4), 1, 2, 7200, 1.0),
            (march_date(10), 2, 2, 7704, 7200 / 7704),
            (march_date(11), 2, 1, 504, 3600 / 504),
            (march_date(25), 1, 1, 0, None),
        ],
    )


@pytest.fixture
def staff(tables_of):
    """Build tables where team A's agents have 4, 3, 2, 2 and 1 sets.

    All but the last have one calling hour. Zed has no team and no sets.
    """
    callers = ["ada"] * 3 + ["old"] + ["ben"] * 3 + ["cy"] * 2 + ["dee"] * 2 + ["eve"]
    return tables_of(
        call_log=[make_call(n, 4, caller) for n, caller in enumerate(callers)]
        + [make_call(99, 25, "eve")],
        dial_counts=[
            *(
                account(login, "A", 4, 6)
                for login in ("ada", "ada", "ben", "cy", "dee", "eve")
            ),
            account("zed", None, None, 20),
            account(None, None, 20),
        ],
        contact_counts=[account("ada", "B", 10, 14)],
        agent_states=[
            state(login, 4, "1:00:00") for login in ("ada", "ben", "cy", "dee", "zed")
        ],
        login_aliases=RENAMED_LOGINS,
    )


def test_agent_totals_do_not_double_count(spark, staff):
    assert_same_rows(
        teams.agent_totals(spark, staff),
        [
            ("ada", "A", 20, 24, 4, 3600, 4.0),
            ("ben", "A", 10, 0, 3, 3600, 3.0),
            ("cy", "A", 10, 0, 2, 3600, 2.0),
            ("dee", "A", 10, 0, 2, 3600, 2.0),
            ("eve", "A", 10, 0, 1, 0, None),
            ("zed", "(none)", 20, 0, 0, 3600, 0.0),
        ],
    )


def test_team_funnels_roll_up_to_grand_total(spark, staff):
    assert_same_rows(
        teams.team_funnel_rollup(spark, staff),
        [
            ("team", "A", 5, 60, 24, 12, 14400, 0.4, 0.5, 3.0),
            ("team", "(none)", 1, 20, 0, 0, 3600, 0.0, None, 0.0),
            ("all", "(all)", 6, 80, 24, 12, 18000, 0.3, 0.5, 2.4),
        ],
    )


def test_leaderboard_includes_ties_for_third_place(spark, staff):
    assert_same_rows(
        teams.team_leaderboard(spark, staff),
        [
            ("A", "ada", 1, 4, 4 / 12),
            ("A", "ben", 2, 3, 3 / 12),
            ("A", "cy", 3, 2, 2 / 12),
            ("A", "dee", 3, 2, 2 / 12),
        ],
    )


def test_percentiles_handle_ties_and_even_sized_and_single_agent_teams(spark, staff):
    assert_same_rows(
        teams.agent_percentile_ranks(spark, staff),
        [
            ("ada", "A", 4.0, 1.0, 1.0, 2.5),
            ("ben", "A", 3.0, 0.75, 2 / 3, 2.5),
            ("cy", "A", 2.0, 0.25, 0.0, 2.5),
            ("dee", "A", 2.0, 0.25, 0.0, 2.5),
            ("zed", "(none)", 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_outcome_mix_includes_rows_without_account(spark, staff):
    assert_same_rows(
        teams.outcome_mix(spark, staff),
        [
            ("A", "booked", 24, 0.4, 0.44),
            ("A", "declined", 36, 0.6, 0.56),
            ("(none)", "booked", 20, 0.5, 0.44),
            ("(none)", "declined", 20, 0.5, 0.56),
        ],
    )


def test_state_shares_use_latest_export_per_day(spark, tables_of):
    data_dir = tables_of(
        agent_states=[
            state(
                "ada", 4, "9:00:00", agent_group="B", exported_at=datetime(2024, 3, 5)
            ),
            state(
                "ada",
                4,
                "2:00:00",
                agent_group="A",
                logged_in="5:00:00",
                ready="1:00:00",
            ),
            state(
                "ada",
                10,
                "junk",
                agent_group="A",
                logged_in="5:00:00",
                after_call_work="1:00:00",
            ),
            state("ada", 11),
        ]
    )
    assert_same_rows(
        teams.state_time_shares(spark, data_dir),
        [
            ("A", march_date(4), 1, 36000, 0.2, 0.1, 0.1, 0.0, 0.0, 0.75),
            ("(none)", march_date(11), 1, 0, *[None] * 6),
        ],
    )


def test_hourly_set_rate_uses_wall_clock_time_even_in_dst_gap(spark, tables_of):
    dst_gap_time = "10 02:30:00"
    log = [
        make_call(1, dst_gap_time),
        make_call(2, dst_gap_time, "Old", NO_SET),
        make_call(3, dst_gap_time, None, None),
    ]
    data_dir = tables_of(
        call_log=[*log, make_call(4, "04 23:59:59", None)], login_aliases=RENAMED_LOGINS
    )
    assert_same_rows(
        calling_patterns.set_rate_by_hour(spark, data_dir),
        [(7, 2, 3, 2, 2 / 3, 1), (1, 23, 1, 1, 1.0, 0)],
    )


def test_lead_source_uses_first_touch_attribution(spark, tables_of):
    log = [
        make_call(1, "04 09:00:00", bonus=NO_SET, lead_id=1, lead_source=" Web "),
        make_call(2, "04 09:01:40", lead_id=1, lead_source="radio"),
        make_call(3, 5, lead_id=2, lead_source="web"),
        make_call(4, 5, lead_id=3, lead_source=""),
        make_call(4, 5, bonus=NO_SET, lead_id=3, lead_source="", logged_at=EDITED_AT),
        make_call(5, 5, lead_source="web"),
    ]
    assert_same_rows(
        calling_patterns.lead_source_conversion(spark, tables_of(call_log=log)),
        [("web", 2, 2, 1.5, 50.0), ("(none)", 1, 0, None, None)],
    )


def test_longest_no_set_streak_breaks_ties_by_earliest_start(spark, tables_of):
    bonuses = [NO_SET, NO_SET, None, NO_SET, NO_SET, "$0", NO_SET]
    log = [make_call(day, day, bonus=bonus) for day, bonus in enumerate(bonuses, 1)]
    assert_same_rows(
        calling_patterns.agent_dry_spells(
            spark, tables_of(call_log=[*log, make_call(9, 1, "ben")])
        ),
        [
            ("ada", 7, 2, datetime(2024, 3, 1, 9), datetime(2024, 3, 2, 9), 1),
            ("ben", 1, 0, None, None, 0),
        ],
    )


def test_cohort_size_is_unchanged_after_week_without_calls(spark, tables_of):
    log = [
        make_call(1, 4),
        make_call(2, 10, "ben", NO_SET),
        make_call(3, 18),
        make_call(4, 11, "cy"),
    ]
    assert_same_rows(
        calling_patterns.agent_cohort_ramp(spark, tables_of(call_log=log)),
        [
            (march_date(4), 0, 2, 1.0, 2, 1, 0.5),
            (march_date(4), 2, 1, 0.5, 1, 1, 1.0),
            (march_date(11), 0, 1, 1.0, 1, 1, 1.0),
        ],
    )


@pytest.fixture
def branches(tables_of):
    """Build weekly export batches for two sites.

    North's call logs overlap and its third week lacks a timecard. South's second week has no sets.
    """
    files = [
        *make_weekly_batch("north", 4, [4, 10], 100, "1:04:30", 2),
        *make_weekly_batch("north", 11, [10, 11], 50, "1:04:30", 4),
        *make_weekly_batch("north", 18, [18], 900, "9:00:00", 9)[:-1],
        *make_weekly_batch("north", 25, [31], 50, "1:00:00", 4),
        *make_weekly_batch("south", 4, [5], 10, "2:00:00", 8, "Adah"),
        *make_weekly_batch("south", 11, [], 30, "2:00:00", 8),
    ]
    return tables_of(export_files=make_export_files(*files))


def test_previous_utilization_is_null_after_skipped_week(spark, branches):
    assert_same_rows(
        sites.site_utilization_trend(spark, branches),
        [
            ("north", march_date(4), 1, 1, 1.08, 2.0, 54.0, None),
            ("north", march_date(11), 1, 1, 1.08, 4.0, 27.0, 54.0),
            ("north", march_date(25), 1, 1, 1.0, 4.0, 25.0, None),
            ("south", march_date(4), 1, 1, 2.0, 8.0, 25.0, None),
            ("south", march_date(11), 1, 0, 0.0, 0.0, None, 25.0),
        ],
    )


def test_validation_reports_missing_and_invalid_export_types(spark, tables_of):
    batch = make_weekly_batch("north", 4, [4], 10, "1:00:00", 2)
    redelivered = [("north", 4, "dials", "AGENT\n"), ("north", 4, "calls", "")]
    data_dir = tables_of(
        export_files=make_export_files(
            *batch[:3], *redelivered, *make_weekly_batch("south", 4, [], 0, "", 0)
        )
    )
    assert_same_rows(
        sites.export_batch_validation(spark, data_dir),
        [
            ("north", march_date(4), 5, "states,timecard", "calls,dials", False),
            ("south", march_date(4), 5, "", "", True),
        ],
    )


def test_period_report_counts_overlapping_calls_once_and_rounds_totals(
    spark, branches, tmp_path
):
    report = site_periods.period_report_from_weekly_exports(
        spark, branches, output_dir=str(tmp_path)
    )
    assert_same_rows(
        report,
        [
            (
                "north",
                3,
                "Ada L",
                200,
                20,
                4,
                2.0,
                0.2,
                3.15,
                3,
                3.25,
                1.23,
                10.0,
                31.5,
            ),
            ("south", 2, "Ada L", 40, 4, 1, 2.5, 0.25, 4.0, 4, 4.0, 0.25, 16.0, 25.0),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "skipped_weeks_2024-03-04_2024-03-31")),
        [
            ("north", march_date(18), "missing timecard"),
            ("south", march_date(18), "absent"),
            ("south", march_date(25), "absent"),
        ],
    )


def test_period_report_excludes_partial_weeks(spark, branches):
    period = Period(march_date(5), march_date(30))
    report = site_periods.period_report_from_weekly_exports(spark, branches, period)
    assert_same_rows(
        report.select("site", "weeks", "sets", "paid_hours"),
        [("north", 1, 1, 4.0), ("south", 1, None, 8.0)],
    )


def test_backfill_scans_raw_text_twice_and_shuffles_it_once(
    spark, cluster_like, branches, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    weekly_site_scorecards(spark, branches)
    _, parse_plan = [plan for plan in plans if "csv_text" in plan]
    assert parse_plan.count("FileScan") == parse_plan.count("Exchange") == 2
