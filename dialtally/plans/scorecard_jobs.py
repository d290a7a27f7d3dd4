"""Jobs that build and publish the scorecard or its intermediate stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from dialtally.domain import timecards
from dialtally.domain.calls import unreadable_calls
from dialtally.functions.numbers import parse_count, percent_label
from dialtally.functions.times import CALL_TIME_FORMATS
from dialtally.operators.aggregates import union_by_name
from dialtally.operators.ranking import with_presorted_row_number
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans import scorecard
from dialtally.plans.scorecard_sums import build_footer, aggregate_by_name
from dialtally.session import run_concurrently
from dialtally.sources.exports import TIMECARD_COLUMNS, CountParser, read_exports
from dialtally.sources.reports import publish, quarantine_rows
from dialtally.sources.scratch import cached, materialize, resolve_output_path
from dialtally.sources.tables import Tables

# Display header for each scorecard column.
DISPLAY_HEADERS = {
    "agent_name": "Agent",
    "dials": "Dials",
    "contacts": "Contacts",
    "sets": "Sets",
    "sets_per_dial_pct": "Sets/Dial",
    "sets_per_contact": "Sets/Contact",
    "calling_hours": "Calling Hours",
    "whole_hours": "Hours",
    "calling_hours_rounded": "Calling Hours (Rounded)",
    "sets_per_hour": "Sets/Calling Hours",
    "paid_hours": "Paid Hours",
    "utilization_pct": "Calling Hours/Paid Hours",
}


def publish_scorecard(
    report: DataFrame,
    period: Period,
    output_dir: str | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``agent_scorecard_<start>_<end>``, sorted by sets descending, and read it back."""
    output_path = resolve_output_path(
        report.sparkSession, output_dir, period.stamp("agent_scorecard")
    )
    sort_order = scorecard.leaderboard_order()
    return publish(report.orderBy(*sort_order), output_path, file_format).orderBy(
        *sort_order
    )


def publish_leaderboard(
    report: DataFrame,
    period: Period,
    output_dir: str | None,
    headers: Mapping[str, str] = DISPLAY_HEADERS,
) -> DataFrame:
    """Write a formatted scorecard as CSV to ``agent_leaderboard_<start>_<end>``.

    The files use display headers and format utilization as a percent label. Returns each row's
    ``place``, ``agent_name``, ``sets`` and ``utilization_label``.
    """
    label = percent_label(col("utilization_pct"))
    display_cols = [
        col(name).alias(headers[name]) for name in scorecard.SCORECARD_COLUMNS
    ]
    output_path = resolve_output_path(
        report.sparkSession, output_dir, period.stamp("agent_leaderboard")
    )
    ordered = report.orderBy(*scorecard.leaderboard_order()).withColumn(
        "utilization_pct", label
    )
    with cached(ordered):
        publish(ordered.select(*display_cols), output_path, "csv")
        ranked = with_presorted_row_number(ordered).withColumnRenamed(
            "utilization_pct", "utilization_label"
        )
        return materialize(
            ranked.select("place", "agent_name", "sets", "utilization_label")
        )


def publish_scorecard_from_exports(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    start: str,
    end: str,
    login_aliases: DataFrame,
    nicknames: DataFrame,
    output_dir: str | None = None,
    header_mapping: Mapping[str, str] | None = None,
    merge_aliases: bool = False,
    formats: Sequence[str] = CALL_TIME_FORMATS,
    count_parser: CountParser = parse_count,
) -> DataFrame:
    """Build, publish and return the scorecard for a date range from the five CSV exports.

    ``paths`` gives a file, directory or glob for each of calls, contacts, dials, states and
    timecard. A missing input or a date that is not a valid ``yyyy-MM-dd`` raises ``ValueError``
    before anything is written. Rerunning a period replaces only that period's report.

    Calls whose timestamp matches none of the ``formats`` and counts rejected by ``count_parser``
    are excluded and quarantined as ``unreadable_calls`` and ``rejected_counts``, with a warning.
    """
    period = Period.parse(start, end)
    exports = read_exports(spark, paths, header_mapping, count_parser)
    tables = Tables.of(**exports, login_aliases=login_aliases, nicknames=nicknames)
    crosstabs = union_by_name(tables.dial_counts, tables.contact_counts)
    rejected = {
        "unreadable_calls": unreadable_calls(tables.call_log, formats),
        "rejected_counts": crosstabs.select(
            "file_id", "record_no", "email", inline("rejected")
        ),
    }
    run_concurrently(
        spark,
        lambda name: quarantine_rows(rejected[name], output_dir, period.stamp(name)),
        rejected,
    )
    report = scorecard.build_scorecard(
        tables, period.contains, merge_aliases=merge_aliases, formats=formats
    )
    return publish_scorecard(report, period, output_dir)


def _build_contacts(tables: Tables, period: Period) -> DataFrame:
    sets = scorecard.count_sets(tables.call_log, tables.login_aliases, period.contains)
    return scorecard.add_contacts(sets, tables.contact_counts)


def _build_dials(tables: Tables, period: Period) -> DataFrame:
    return scorecard.add_dials(_build_contacts(tables, period), tables.dial_counts)


def agent_sets(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Count sets per login in the period and quarantine calls with unparseable timestamps."""
    tables = Tables.in_folder(spark, data_dir)
    quarantine_rows(
        unreadable_calls(tables.call_log), output_dir, period.stamp("unreadable_calls")
    )
    return scorecard.count_sets(tables.call_log, tables.login_aliases, period.contains)


def agent_contacts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each agent's contact and set counts."""
    return _build_contacts(Tables.in_folder(spark, data_dir), period)


def agent_dials(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each agent's dials, contacts and sets, with set rates per dial and per contact."""
    return _build_dials(Tables.in_folder(spark, data_dir), period)


def calling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours each dialer account spent in the on-call or ready state."""
    return scorecard.compute_account_hours(
        Tables.in_folder(spark, data_dir).agent_states
    )


def agent_productivity(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the scorecard without payroll: call counts, calling hours and sets per hour."""
    tables = Tables.in_folder(spark, data_dir)
    return scorecard.add_hours(
        _build_dials(tables, period),
        scorecard.compute_account_hours(tables.agent_states),
    )


def paid_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each employee's paid hours and publish unmatched header and total lines."""
    tables = Tables.in_folder(spark, data_dir)
    output_path = resolve_output_path(spark, output_dir, "unpaired_timecard_lines")
    lines = timecards.get_headers_and_totals(tables.timecard_lines)
    lines = materialize(lines.drop(*TIMECARD_COLUMNS))
    publish(timecards.find_unmatched_lines(lines), output_path)
    return scorecard.resolve_employee_names(
        timecards.get_matched_totals(lines), tables.nicknames
    )


def agent_scorecard(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the period's scorecard as a table and return it sorted by sets descending."""
    report = scorecard.build_scorecard(
        Tables.in_folder(spark, data_dir), period.contains
    )
    return publish_scorecard(report, period, output_dir, file_format)


def scorecard_merged_aliases(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the scorecard with each agent's login aliases aggregated, not listed separately."""
    tables = Tables.in_folder(spark, data_dir)
    return scorecard.build_scorecard(tables, period.contains, merge_aliases=True)


def scorecard_display_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the scorecard as CSV for spreadsheets and return the ranked leaderboard."""
    report = scorecard.build_scorecard(
        Tables.in_folder(spark, data_dir), period.contains
    )
    return publish_leaderboard(report, period, output_dir)


def scorecard_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the scorecard footer: the total and mean of each metric."""
    join_inputs = scorecard.build_scorecard_sides(
        Tables.in_folder(spark, data_dir), period.contains
    )
    return build_footer(aggregate_by_name(*join_inputs))
