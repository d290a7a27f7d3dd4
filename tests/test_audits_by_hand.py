"""Boundary tests for the audits, using small inputs and hand-calculated expected results."""

from datetime import datetime

from dialtally.audits import (
    call_sheet,
    dialer_exports,
    export_contents,
    payroll,
    resends,
)
from dialtally.sources.time_layouts import parse_with_inferred_layout
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.hand_rows import (
    NO_SET,
    RENAMED_LOGINS,
    account,
    make_weekly_batch,
    make_call,
    make_export_files,
    march_date,
    state,
    timecard,
)


def test_call_log_quality_flags_rows_as_late_only_after_24_hours(spark, tables_of):
    day_later = datetime(2024, 3, 5, 9)
    next_day = datetime(2024, 3, 6)
    calls = [
        *[make_call(1, "04 09:00:00", logged_at=day_later)] * 2,
        make_call(2, "04 08:59:59", None, "$5", logged_at=day_later),
        *[make_call(1, 4, bonus=None, call_time="soon", logged_at=next_day)] * 2,
        make_call(3, 4, call_time=None, logged_at=next_day),
    ]
    assert_same_rows(
        call_sheet.call_log_quality(spark, tables_of(call_log=calls)),
        [
            (march_date(5), 3, 1, 0, 1, 0, 0, 1, 0, 1),
            (march_date(6), 3, 1, 1, 0, 1, 2, 0, 2, 0),
        ],
    )


def test_flags_sets_without_same_day_calling_time(spark, tables_of):
    data_dir = tables_of(
        call_log=[
            make_call(1, 4, "old"),
            make_call(2, 5, bonus=None),
            make_call(3, 6),
            make_call(4, 25),
        ],
        agent_states=[
            state("ada", 4, "0:00:01"),
            state("ada", 5, "0:00:00"),
            state("Ada", 6, "1:0:0"),
        ],
        login_aliases=RENAMED_LOGINS,
    )
    assert_same_rows(
        call_sheet.sets_without_calling_time(spark, data_dir),
        [
            (2, "ada", march_date(5), None, "no_calling_time"),
            (3, "ada", march_date(6), "$5.00", "no_state_row"),
        ],
    )


def test_flags_repeated_claims_within_604800_wall_clock_seconds(spark, tables_of):
    times = ["04 09:00:00", "11 09:00:00", "18 09:00:01", "18 09:00:01"]
    calls = [
        make_call(n, *args, lead_id=7)
        for n, args in enumerate(zip(times, ["ada", None, "ben", "cy"]))
    ]
    calls.append(make_call(9, 15, bonus=NO_SET, lead_id=7))
    assert_same_rows(
        call_sheet.repeated_set_claims(spark, tables_of(call_log=calls)),
        [
            (1, 7, datetime(2024, 3, 11, 9), None, 0, "ada", 604_800),
            (3, 7, datetime(2024, 3, 18, 9, 0, 1), "cy", 2, "ben", 0),
        ],
    )


def test_restatement_includes_rows_logged_at_cutoff(spark, tables_of):
    cutoff = datetime(2024, 3, 25)
    before_cutoff = datetime(2024, 3, 24, 23, 59, 59)
    calls = [make_call(1, 4), make_call(2, 4), make_call(2, 4, "ben", logged_at=cutoff)]
    calls += [
        make_call(3, 4, "ben", logged_at=cutoff),
        make_call(4, 4, "cy", logged_at=before_cutoff),
    ]
    assert_same_rows(
        call_sheet.sets_restatement(spark, tables_of(call_log=calls)),
        [("ada", 2, 1, 0, 1), ("ben", 0, 2, 2, 0)],
    )


def test_state_time_audit_allows_24_hours_and_60_second_discrepancy(spark, tables_of):
    durations = [
        ("24:00:00", "23:59:00"),
        ("24:00:01", "24:00:01"),
        ("1:00:00", "1:01:01"),
        (None, "0:00:05"),
        (None, "1:00"),
    ]
    states = [
        state("ada", n, calling, logged_in=total)
        for n, (total, calling) in enumerate(durations, 1)
    ]
    audit_df = dialer_exports.state_time_audit(
        spark, tables_of(agent_states=states * 2)
    )
    assert_same_rows(
        audit_df.drop("email", "exported_at"),
        [
            (march_date(2), 86401, 86401, "over_a_day"),
            (march_date(3), 3600, 3661, "unbalanced"),
            (march_date(4), None, 5, "no_login"),
            (march_date(5), None, 0, "bad_duration"),
        ],
    )


def test_source_coverage_reports_join_fanout(spark, tables_of):
    data_dir = tables_of(
        call_log=[make_call(1, 4), make_call(2, 4, "old"), make_call(3, 4, "ben")],
        dial_counts=[account(login) for login in ("ada", "ada", "ada", "ben", "Ben")],
        contact_counts=[account("ada"), account("ben")],
        agent_states=[state("ada", 4), state("ben", 4), state("ben", 5)],
        login_aliases=RENAMED_LOGINS,
    )
    assert_same_rows(
        dialer_exports.agent_source_coverage(spark, data_dir),
        [
            ("ada", 2, 2, 3, 1, 1, 6, "multiplied"),
            ("ben", 1, 1, 1, 1, 1, 1, "once"),
            ("Ben", 0, 0, 1, 0, 0, 0, "dropped"),
        ],
    )


def test_contact_dial_mismatches_treats_null_as_zero(spark, tables_of):
    data_dir = tables_of(
        dial_counts=[account("ada", None, 2, None), account("ada", None, 3, None)],
        contact_counts=[account("ada", None, 4, 0), account("ben", None, None, 1)],
    )
    assert_same_rows(
        dialer_exports.contact_dial_mismatches(spark, data_dir),
        [
            ("ada@x.test", "booked", 5, 4, -1, True),
            ("ben@x.test", "declined", 0, 1, 1, False),
        ],
    )


def test_tiers_round_down_at_13_and_14_hundredths(spark, tables_of):
    durations = ["1:07:12", "1:07:48", "1:08:24", "1:09:00", "0:54:00"]
    data_dir = tables_of(
        agent_states=[
            state(f"agent{n}", 4, duration) for n, duration in enumerate(durations)
        ]
    )
    assert_same_rows(
        dialer_exports.tier_rounding_effect(spark, data_dir),
        [
            (0, 0.0, 3, 3.39, 3.0, 3.5, 2),
            (15, 0.25, 1, 1.15, 1.25, 1.25, 0),
            (90, 1.0, 1, 0.9, 1.0, 1.0, 0),
        ],
    )


TIMECARD = timecard(
    "||||3|",
    "ID: 1|Lark, ADA",
    "Work|6|2|0|8|0",
    "Lunch|0|0|0|0|0.5",
    "|6|2|0|8.004|0.5",
    "ID: 2|Finch, Bob",
    "Work|4|0|0|4|0",
    "||||4.006|",
    "ID: 3|Wren, Cy",
    "ID: 1|Lamb, Ada",
    "Work|x||0|1|0",
    "||||2|",
)


def test_timecard_block_audit_allows_rounding_tolerance(spark, tables_of):
    assert_same_rows(
        payroll.timecard_block_audit(spark, tables_of(timecard_lines=TIMECARD)).drop(
            "file_id"
        ),
        [
            (1, None, 1, 3.0, 0.0, "no_header"),
            (2, "1", 1, 8.004, 8.0, "ok"),
            (6, "2", 1, 4.006, 4.0, "mismatch"),
            (9, "3", 0, 0.0, 0.0, "no_total"),
            (10, "1", 2, 3.0, 0.0, "many_totals"),
        ],
    )


def test_pay_breakdown_aggregates_repeated_employee_blocks(spark, tables_of):
    assert_same_rows(
        payroll.timecard_pay_breakdown(spark, tables_of(timecard_lines=TIMECARD)),
        [
            ("1", "Work", 2, 6.0, 2.0, 0.0, 9.0, 0.0),
            ("1", "Lunch", 1, 0.0, 0.0, 0.0, 0.0, 0.5),
            ("2", "Work", 1, 4.0, 0.0, 0.0, 4.0, 0.0),
        ],
    )


def test_classifies_names_as_matched_ambiguous_or_unmatched(spark, tables_of):
    names = [("Ada", "Lark"), ("Robert", "Finch"), ("Cy", "Wren"), ("Dee", None)]
    data_dir = tables_of(
        timecard_lines=TIMECARD
        + [{**line, "file_id": 2} for line in timecard("ID: 4|Roe, Al", "||||1|")],
        dial_counts=[
            account("a", first_name=first, last_name=last) for first, last in names
        ],
        nicknames=[{"nickname": "Bob", "first_name": "Robert"}],
    )
    assert_same_rows(
        payroll.payroll_match_audit(spark, data_dir),
        [
            ("Ada L", 1, 3, 11.004, "ambiguous"),
            ("Robert F", 1, 1, 4.006, "matched"),
            ("Cy W", 1, 0, None, "dialer_only"),
            ("Al R", 0, 1, 1.0, "payroll_only"),
        ],
    )


CROSSTAB = "AGENT,EXTENSION,A / CALLS count,B / CALLS count,\nada,100,1,2,\n,1e1,0.5,n/a,,surplus"


def test_infers_text_type_when_any_cell_is_non_numeric(spark, tables_of):
    data_dir = tables_of(
        export_files=make_export_files(("north", 4, "dials", CROSSTAB))
    )
    assert_same_rows(
        export_contents.export_column_types(spark, data_dir).drop("file_id"),
        [
            (1, "AGENT", 1, 0, "text"),
            (2, "EXTENSION", 2, 2, "numeric"),
            (3, "A / CALLS count", 2, 2, "numeric"),
            (4, "B / CALLS count", 2, 1, "text"),
            (5, None, 0, 0, "empty"),
        ],
    )
    totals_df = export_contents.numeric_column_totals(spark, data_dir)
    assert_same_rows(totals_df, [(1, 2, "ada", 101.0, 3), (1, 3, None, 10.5, 0)])


def test_header_comparison_skips_empty_exports(spark, tables_of):
    csv_by_day = {4: "A,B", 11: "", 18: '"C",A', 25: "A,C"}
    data_dir = tables_of(
        export_files=make_export_files(
            *(("north", d, "dials", t) for d, t in csv_by_day.items())
        )
    )
    assert_same_rows(
        export_contents.export_header_changes(spark, data_dir).drop("site", "kind"),
        [
            (march_date(18), "B", march_date(4), "removed"),
            (march_date(18), "C", march_date(4), "added"),
        ],
    )


def test_sums_decimal_counts_and_quarantines_non_numeric_cells(spark, tmp_path, caplog):
    text = "AGENT,A / CALLS count,A / CALLS count,EXTENSION\nada,5.0,5,9\n,-0.5,n/a,x\nben,,"
    files_df = make_df(spark, "file_id bigint, csv_text string", [(1, text)])
    assert_same_rows(
        export_contents.recover_decimal_counts(files_df, str(tmp_path)),
        [(1, 2, "ada", 10.0, 1, 0), (1, 3, None, -0.5, 1, 1), (1, 4, "ben", 0.0, 0, 0)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_count_cells"))
    assert_same_rows(rejected_df, [(1, 3, "A / CALLS count", "n/a")])
    assert "1 set aside" in caplog.text


def test_compares_each_resent_file_with_previous_version(spark, tables_of):
    first_batch = make_weekly_batch("north", 4, [4, 5], 20, "1:00:00", 8)
    second_batch = make_weekly_batch("north", 4, [4, 11], 21, "1:00:30", 8.004)
    copy_with_bom = (*second_batch[1][:3], "\ufeff" + second_batch[1][3])
    empty_file = ("north", 4, "timecard", "")
    data_dir = tables_of(
        export_files=make_export_files(
            *first_batch, *second_batch, copy_with_bom, empty_file
        )
    )
    assert_same_rows(
        resends.resent_export_changes(spark, data_dir).drop("site", "week_start"),
        [
            (6, "ada", 1, "calls", 2.0, 1.0),
            (7, "ada@x.test", 2, "dials", 20.0, 21.0),
            (9, "ada@x.test", 4, "states", 3600.0, 3630.0),
            (12, "1", 10, "timecard", 8.004, 0.0),
        ],
    )


def test_infers_best_matching_timestamp_layout_per_sheet(spark, tmp_path):
    expected = [
        ("am", "3/4/2024 12:05 AM", 1, False, datetime(2024, 3, 4, 0, 5)),
        ("am", "3/4/2024 12:05 PM", 1, False, datetime(2024, 3, 4, 12, 5)),
        ("am", "3/10/2024 02:30 AM", 1, False, datetime(2024, 3, 10, 2, 30)),
        ("am", "3/4/2024 0:05 AM", 1, False, None),
        ("am", "2024-03-04", 1, False, None),
        ("day first", "13/3/2024 9:00:00", 5, False, datetime(2024, 3, 13, 9)),
        ("day first", "4/3/2024 9:00:00", 5, False, datetime(2024, 3, 4, 9)),
        ("either", "4/3/2024 9:00:00", 0, True, datetime(2024, 4, 3, 9)),
        ("iso", "2024-03-04T09:05:01", 2, False, datetime(2024, 3, 4, 9, 5, 1)),
        ("date", "2024-02-29", 4, False, datetime(2024, 2, 29)),
        ("none", "2023-02-29", None, False, None),
        ("none", " 2024-02-29", None, False, None),
        ("none", None, None, False, None),
    ]
    calls_df = make_df(
        spark, "sheet string, time_text string", [row[:2] for row in expected]
    )
    assert_same_rows(
        parse_with_inferred_layout(calls_df, output_dir=str(tmp_path)), expected
    )
    assert spark.read.parquet(str(tmp_path / "calls_outside_layout")).count() == 4
