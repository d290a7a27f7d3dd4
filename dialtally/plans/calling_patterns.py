"""Call-to-set conversion by time, agent cohort, lead source and number of attempts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    hour,
    max_by,
    row_number,
    struct,
    weekday,
    when,
)

from dialtally.domain import calls
from dialtally.functions.numbers import ratio
from dialtally.functions.times import seconds_between, week_start
from dialtally.operators import ranking
from dialtally.operators.aggregates import total, sum_columns
from dialtally.operators.ordered import (
    SLICE_COLUMN,
    preceding_rows_window,
    cumulative_window,
    with_range_slice,
)
from dialtally.period import Period
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

COHORT_PERIOD = Period(date(2024, 2, 5), date(2024, 3, 31))


def compute_hourly_set_rates(
    call_log: DataFrame, login_aliases: DataFrame
) -> DataFrame:
    """Compute calls, sets, set rate and distinct agents per weekday (1 is Monday) and hour."""
    time_keys = {"week_day": weekday("call_day") + 1, "call_hour": hour("call_ts")}
    timestamped_calls = (
        calls.typed_calls(call_log).where("call_ts IS NOT NULL").withColumns(time_keys)
    )
    return (
        calls.count_calls_by_agent(timestamped_calls, login_aliases, list(time_keys))
        .groupBy(*time_keys)
        .agg(
            *sum_columns("calls", "sets"),
            ratio(F.sum("sets"), F.sum("calls")).alias("set_rate"),
            count("agent").alias("agents"),
        )
    )


def compute_cohort_ramp(
    call_log: DataFrame, login_aliases: DataFrame, period: Period
) -> DataFrame:
    """Compute weekly retention and set rate per cohort (the week of an agent's first call in the period)."""
    period_calls = (
        calls.get_attributed_calls(call_log)
        .where(period.contains(col("call_day")))
        .withColumn("week_start", week_start(col("call_day")))
    )
    tenure_week = (datediff("week_start", "cohort_week") / 7).cast("int")
    cohort_weeks = (
        calls.count_calls_by_agent(period_calls, login_aliases, ["week_start"])
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("agent"))
        )
        .groupBy("cohort_week", tenure_week.alias("tenure_week"))
        .agg(count("*").alias("active_agents"), *sum_columns("calls", "sets"))
    )
    cohort_size = first("active_agents").over(
        cumulative_window(["cohort_week"], ["tenure_week"])
    )
    return cohort_weeks.select(
        "cohort_week",
        "tenure_week",
        "active_agents",
        ratio("active_agents", cohort_size).alias("retention"),
        "calls",
        "sets",
        ratio("sets", "calls").alias("set_rate"),
    )


def build_lead_journeys(call_log: DataFrame) -> DataFrame:
    """Return each lead's first-call ``source``, ``calls_to_set`` and ``seconds_to_set``.

    The last two are null for leads without a set. A placeholder lead can be a heavily skewed key,
    so each lead's calls are pre-aggregated per slice and the partial results are then combined.
    """
    latest_calls = calls.latest_calls(
        calls.typed_calls(call_log), ["lead_id", "call_ts", "source", "is_set"]
    ).dropna(subset=["lead_id", "call_ts"])
    has_no_prior_set = col("sets_before") == 0
    slice_summaries = (
        with_range_slice(latest_calls, ["lead_id"], calls.CALL_ORDER)
        .withColumn(
            "sets_before",
            count_if("is_set").over(
                preceding_rows_window(["lead_id", SLICE_COLUMN], calls.CALL_ORDER)
            ),
        )
        .where(has_no_prior_set)
        .groupBy("lead_id", SLICE_COLUMN)
        .agg(
            F.min(struct(*calls.CALL_ORDER, "source")).alias("first_call"),
            count("*").alias("calls"),
            F.min(when(col("is_set"), col("call_ts"))).alias("set_ts"),
        )
    )
    leads = (
        slice_summaries.withColumn(
            "sets_before",
            count("set_ts").over(preceding_rows_window(["lead_id"], [SLICE_COLUMN])),
        )
        .where(has_no_prior_set)
        .groupBy("lead_id")
        .agg(
            F.min("first_call").alias("first_call"),
            *sum_columns("calls"),
            F.min("set_ts").alias("set_ts"),
        )
    )
    return leads.select(
        "lead_id",
        "first_call.source",
        when(col("set_ts").isNotNull(), col("calls")).alias("calls_to_set"),
        seconds_between(col("first_call.call_ts"), col("set_ts")).alias(
            "seconds_to_set"
        ),
    )


def compute_source_conversion(journeys: DataFrame) -> DataFrame:
    """Aggregate lead journeys by source: leads, conversions, and mean calls and median time to set."""
    duration_counts = materialize(
        journeys.groupBy("source", "seconds_to_set").agg(
            count("*").alias("ties"), F.sum("calls_to_set").alias("calls_to_set")
        )
    )
    is_converted = col("seconds_to_set").isNotNull()
    converted_count = total(when(is_converted, col("ties")))
    source_stats = duration_counts.groupBy("source").agg(
        F.sum("ties").alias("leads"),
        converted_count.alias("converted"),
        ratio(F.sum("calls_to_set"), converted_count).alias("mean_calls_to_set"),
    )
    distribution = ranking.with_rows_before(
        duration_counts.where(is_converted), ["source"], ["seconds_to_set"], col("ties")
    )
    medians = ranking.compute_medians(
        distribution, ["source"], "seconds_to_set", "median_seconds_to_set"
    )
    return source_stats.join(medians, "source", "left")


def find_no_set_streaks(call_log: DataFrame, login_aliases: DataFrame) -> DataFrame:
    """Find each agent's longest (earliest on ties) and current streak of calls without a set.

    A segment (``stretch``) is a set plus the no-set calls that follow it. Segments are computed
    within slices of an agent's calls. Only a slice's first and last segments can span a slice
    boundary, so only those two and the slice's longest segment are kept for the merge.
    """
    latest_calls = calls.latest_calls(
        calls.typed_calls(call_log), ["login", "call_ts", "is_set"]
    )
    agent_calls = calls.with_agent(latest_calls.dropna(), login_aliases, call_log)
    slice_keys = ["agent", SLICE_COLUMN]
    no_set_ts = when(~col("is_set"), col("call_ts"))
    segments = (
        with_range_slice(agent_calls, ["agent"], calls.CALL_ORDER)
        .withColumn(
            "stretch",
            count_if("is_set").over(cumulative_window(slice_keys, calls.CALL_ORDER)),
        )
        .groupBy(*slice_keys, "stretch")
        .agg(
            count("*").alias("calls"),
            count(no_set_ts).alias("dry_calls"),
            F.min(no_set_ts).alias("spell_start"),
            F.max(no_set_ts).alias("spell_end"),
        )
    )
    slice_window = Window.partitionBy(*slice_keys)
    longest_first_window = slice_window.orderBy(desc("dry_calls"), "stretch")
    candidate_segments = (
        segments.withColumn("is_longest", row_number().over(longest_first_window) == 1)
        .withColumn("is_last", col("stretch") == F.max("stretch").over(slice_window))
        .withColumn("calls", when(col("is_longest"), F.sum("calls").over(slice_window)))
        .where("stretch = 0 OR is_longest OR is_last")
    )
    # Segment 0 does not start with a set, so it continues the previous slice's last segment.
    streak_id = count_if(col("stretch") > 0).over(
        cumulative_window(["agent"], [SLICE_COLUMN, "stretch"])
    )
    streaks = (
        candidate_segments.withColumn("spell_no", streak_id)
        .groupBy("agent", "spell_no")
        .agg(
            *sum_columns("calls", "dry_calls"),
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
        )
    )
    streak_sort_key = struct("dry_calls", -col("spell_no"))
    return streaks.groupBy("agent").agg(
        *sum_columns("calls"),
        F.max("dry_calls").alias("longest_spell"),
        max_by("spell_start", streak_sort_key).alias("spell_start"),
        max_by("spell_end", streak_sort_key).alias("spell_end"),
        max_by("dry_calls", "spell_no").alias("current_spell"),
    )


def set_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the set rate by weekday and hour, for shift planning."""
    tables = Tables.in_folder(spark, data_dir)
    return compute_hourly_set_rates(tables.call_log, tables.login_aliases)


def agent_cohort_ramp(
    spark: SparkSession, data_dir: str, period: Period = COHORT_PERIOD
) -> DataFrame:
    """Report retention and set rate over time for each weekly cohort of new agents."""
    tables = Tables.in_folder(spark, data_dir)
    return compute_cohort_ramp(tables.call_log, tables.login_aliases, period)


def lead_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversions, calls to set and time to set for each lead source."""
    return compute_source_conversion(
        build_lead_journeys(Tables.in_folder(spark, data_dir).call_log)
    )


def agent_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's longest and current streak of calls without a set, for coaching."""
    tables = Tables.in_folder(spark, data_dir)
    return find_no_set_streaks(tables.call_log, tables.login_aliases)
