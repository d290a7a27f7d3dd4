"""Multi-week scorecards per site, aggregated from weekly exports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    when,
)

from dialtally.domain import dialer, inbox, timecards
from dialtally.functions.times import week_start
from dialtally.operators.aggregates import union_by_name
from dialtally.period import Period
from dialtally.plans import scorecard, sites
from dialtally.sources.reports import publish
from dialtally.sources.scratch import materialize, resolve_output_path
from dialtally.sources.tables import Tables

FOUR_WEEKS = Period(date(2024, 3, 4), date(2024, 3, 31))

_SITE_KEYS = ("site",)


def _last(value: Column | str) -> Column:
    return max_by(value, struct("week_start", "line_no"))


def _aggregate_accounts(crosstab: DataFrame) -> DataFrame:
    """Sum counts per site and account, keeping the latest first and last name."""
    latest_names = _last(struct("first_name", "last_name")).alias("names")
    accounts = dialer.drop_missing_accounts(crosstab).groupBy("site", "email")
    return accounts.agg(F.sum("n_all").alias("n_all"), latest_names).select(
        "*", "names.*"
    )


def _aggregate_employees(timecard_lines: DataFrame) -> DataFrame:
    """Sum paid hours per site and employee number, keeping the latest employee header."""
    employees = timecards.get_employee_totals(timecard_lines).groupBy(
        "site", "employee.employee_no"
    )
    return employees.agg(
        F.sum("paid").alias("paid"), _last("employee").alias("employee")
    )


def build_period_scorecards(tables: Tables, batches: DataFrame) -> DataFrame:
    """Build one scorecard per site from its runnable ``batches``; ``weeks`` is the batch count.

    Each call log is filtered to its own week, so overlapping logs do not double-count calls.
    Rounding and ratios are applied to the period totals.
    """
    weekly = sites.load_batch_tables(tables, batches)
    sets = scorecard.count_sets(
        weekly.call_log, weekly.login_aliases, inbox.in_own_week, _SITE_KEYS
    )
    contacts = scorecard.add_contacts(
        sets, _aggregate_accounts(weekly.contact_counts), _SITE_KEYS
    )
    dials = scorecard.add_dials(
        contacts, _aggregate_accounts(weekly.dial_counts), _SITE_KEYS
    )
    hours = scorecard.compute_account_hours(weekly.agent_states, _SITE_KEYS)
    payroll = scorecard.resolve_employee_names(
        _aggregate_employees(weekly.timecard_lines), weekly.nicknames, _SITE_KEYS
    )
    report = scorecard.add_payroll(
        scorecard.add_hours(dials, hours, _SITE_KEYS), payroll, _SITE_KEYS
    )
    week_counts = (
        batches.where("runnable").groupBy("site").agg(count("*").alias("weeks"))
    )
    return week_counts.join(report, "site")


def skipped_weeks(
    export_files: DataFrame, batches: DataFrame, period: Period
) -> DataFrame:
    """Return the period's weeks excluded from each known site's report, with the ``reason``."""
    week_starts = sequence(
        week_start(lit(period.start)), lit(period.end), lit(timedelta(7))
    )
    expected = (
        export_files.select("site")
        .distinct()
        .withColumn("week_start", explode(week_starts))
    )
    missing = expected.join(batches, list(inbox.BATCH_KEYS), "left_anti").withColumn(
        "reason",
        when(_is_week_in_period(period), "absent").otherwise(
            "partly outside the period"
        ),
    )
    errors = [
        concat(lit(f"{error_type} "), nullif(f"{error_type}_kinds", lit("")))
        for error_type in ("missing", "broken")
    ]
    invalid = batches.where("NOT runnable").withColumn(
        "reason", concat_ws("; ", *errors)
    )
    return union_by_name(missing, invalid.select(*missing.columns))


def _is_week_in_period(period: Period) -> Column:
    return col("week_start").between(period.start, period.end - timedelta(days=6))


def period_report_from_weekly_exports(
    spark: SparkSession,
    data_dir: str,
    period: Period = FOUR_WEEKS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each site's scorecard for the period's full weeks, plus a list of skipped weeks."""
    tables = Tables.in_folder(spark, data_dir)
    inputs = sites.with_export_files(
        tables, tables.export_files.where(_is_week_in_period(period))
    )
    batches = materialize(sites.validate_batches(inputs.export_files))

    def publish_report(df: DataFrame, name: str) -> DataFrame:
        return publish(df, resolve_output_path(spark, output_dir, period.stamp(name)))

    publish_report(skipped_weeks(tables.export_files, batches, period), "skipped_weeks")
    # Sort by site so that queries filtering on one site can skip the other sites' files.
    report = build_period_scorecards(inputs, batches).orderBy(
        "site", *scorecard.leaderboard_order()
    )
    return publish_report(report, "site_scorecards")
