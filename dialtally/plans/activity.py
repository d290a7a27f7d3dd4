"""Daily calls, sets and calling time per agent, and the time-series reports derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, unix_date

from dialtally.domain import calls, dialer
from dialtally.functions.numbers import per_hour, ratio, round_half_even
from dialtally.functions.tiers import snap_to_tiers
from dialtally.functions.times import SECONDS_PER_HOUR, week_start
from dialtally.operators.aggregates import union_by_name, sum_columns
from dialtally.operators.joins import lookup_join
from dialtally.operators.ranking import rank_by_count
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.sources.reports import publish
from dialtally.sources.scratch import materialize, resolve_output_path
from dialtally.sources.tables import Tables

# Two calendar months, the report period and its last week.
DEFAULT_RANGES = (
    Period(date(2024, 2, 1), date(2024, 2, 29)),
    Period(date(2024, 3, 1), date(2024, 3, 31)),
    DEFAULT_PERIOD,
    Period(date(2024, 3, 18), date(2024, 3, 24)),
)


def sets_per_hour() -> Column:
    """Compute unrounded ``sets_per_hour`` from the ``sets`` and ``calling_seconds`` columns."""
    return per_hour(col("sets"), col("calling_seconds")).alias("sets_per_hour")


def build_daily_activity(tables: Tables) -> DataFrame:
    """Return one row per agent and day present in either the call log or the dialer export.

    Rows are not deduplicated: duplicates, edits and re-exports all count. Metrics from a missing
    source default to 0.
    """
    call_counts = calls.count_calls_by_login(
        calls.get_attributed_calls(tables.call_log), tables.login_aliases, ["call_day"]
    )
    account_days = dialer.with_calling_seconds(
        dialer.get_valid_account_days(tables.agent_states)
    )
    return (
        union_by_name(
            call_counts.withColumnRenamed("call_day", "activity_day"),
            account_days.select(
                dialer.account_agent(),
                col("work_day").alias("activity_day"),
                "calling_seconds",
            ),
        )
        .groupBy("agent", "activity_day")
        .agg(*sum_columns("calls", "sets", "calling_seconds"))
        .select("*", sets_per_hour())
    )


def build_range_report(activity: DataFrame, ranges: Sequence[Period]) -> DataFrame:
    """Compute sets, calling hours and sets per tier-rounded hour for each agent and date range.

    Ranges may overlap. The daily activity is scanned once regardless of the number of ranges.
    """
    if not ranges:
        raise ValueError("Name at least one date range")
    bounds = [
        struct(
            lit(period.start).alias("range_start"), lit(period.end).alias("range_end")
        )
        for period in sorted(set(ranges))
    ]
    hours = round_half_even(F.sum("calling_seconds") / SECONDS_PER_HOUR)
    return (
        activity.select("*", inline(array(*bounds)))
        .where(col("activity_day").between(col("range_start"), col("range_end")))
        .groupBy("range_start", "range_end", "agent")
        .agg(*sum_columns("sets"), hours.alias("calling_hours"))
        .withColumn("calling_hours_rounded", snap_to_tiers(col("calling_hours")))
        .withColumn(
            "sets_per_hour", round_half_even(ratio("sets", "calling_hours_rounded"))
        )
    )


def previous_week_value(value_col: str, group_col: str) -> Column:
    """Return the group's ``value_col`` from exactly one week before ``week_start``, or null."""
    previous_week_window = (
        Window.partitionBy(group_col)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return F.max(value_col).over(previous_week_window)


def compute_weekly_trend(activity: DataFrame) -> DataFrame:
    """Compute each agent's weekly sets and overall rank, with week-over-week changes."""
    weekly = materialize(
        activity.groupBy(
            "agent", week_start(col("activity_day")).alias("week_start")
        ).agg(*sum_columns("sets", "calling_seconds"))
    )
    ranks = rank_by_count(weekly, ["week_start"], "sets")
    return lookup_join(weekly, ranks, ["week_start", "sets"]).select(
        *weekly.columns,
        sets_per_hour(),
        "place",
        (col("sets") - previous_week_value("sets", "agent")).alias("sets_change"),
        (previous_week_value("place", "agent") - col("place")).alias("places_gained"),
    )


def compute_rolling_week(activity: DataFrame) -> DataFrame:
    """Compute metrics per agent and day over the seven calendar days ending on that day."""
    rolling_window = (
        Window.partitionBy("agent")
        .orderBy(unix_date("activity_day"))
        .rangeBetween(-6, 0)
    )
    return activity.select(
        "agent",
        "activity_day",
        count("*").over(rolling_window).alias("active_days"),
        F.sum("sets").over(rolling_window).alias("sets_7d"),
        F.sum("calling_seconds").over(rolling_window).alias("calling_seconds_7d"),
    ).withColumn(
        "sets_per_hour_7d", per_hour(col("sets_7d"), col("calling_seconds_7d"))
    )


def agent_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the daily activity table used to report on arbitrary date ranges."""
    activity = build_daily_activity(Tables.in_folder(spark, data_dir))
    output_path = resolve_output_path(spark, output_dir, "agent_daily_activity")
    # Sort by day so that date-range queries can skip unrelated row groups.
    return publish(activity.sortWithinPartitions("activity_day"), output_path)


def agent_date_range_report(
    spark: SparkSession, data_dir: str, ranges: Sequence[Period] = DEFAULT_RANGES
) -> DataFrame:
    """Report on several date ranges at once, applying each to both calls and dialer days."""
    return build_range_report(
        build_daily_activity(Tables.in_folder(spark, data_dir)), ranges
    )


def weekly_agent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's sets and leaderboard rank week over week."""
    return compute_weekly_trend(build_daily_activity(Tables.in_folder(spark, data_dir)))


def rolling_sets_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's sets per calling hour over a rolling seven-day window."""
    return compute_rolling_week(build_daily_activity(Tables.in_folder(spark, data_dir)))
