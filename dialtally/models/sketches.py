"""Approximate aggregates using mergeable sketches, where exact results would shuffle every row."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
)

from dialtally.domain import calls, dialer
from dialtally.functions.times import duration_seconds, week_start
from dialtally.sources.exports import STATE_COLUMNS
from dialtally.sources.tables import read_table

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)
# Two-stage aggregation: per-task sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_lead_reach(call_log: DataFrame, window_days: int = 28) -> DataFrame:
    """Count calls and estimate distinct leads per source, daily and over ``window_days`` days.

    The trailing window applies only to the lead estimate; calls are counted per day.
    """
    daily_sketches = (
        calls.typed_calls(call_log.where(col("lead_id").isNotNull()))
        .where(col("call_ts").isNotNull())
        .groupBy("source", "call_day")
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("lead_id", HLL_PRECISION).alias("seen"),
        )
    )
    trailing_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("call_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "source",
        "call_day",
        "calls",
        hll_sketch_estimate("seen").alias("leads"),
        hll_sketch_estimate(hll_union_agg("seen").over(trailing_window)).alias(
            f"leads_{window_days}d"
        ),
    )


def estimate_state_time_quantiles(agent_states: DataFrame) -> DataFrame:
    """Count parseable daily durations and estimate their p50, p90 and p99 per week and state."""
    durations = (
        dialer.with_work_day(agent_states)
        .where(col("work_day").isNotNull())
        .withColumn("week_start", week_start(col("work_day")))
        .unpivot("week_start", list(STATE_COLUMNS), "state_name", "duration")
        .withColumn("seconds", duration_seconds(col("duration")))
    )
    quantiles = percentile_approx(
        "seconds", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        durations.groupBy("week_start", "state_name")
        .agg(
            count("seconds").alias("value_count"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
        )
        .where(col("value_count") > 0)
    )


def find_frequent_leads(call_log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every lead with at least ``min_share`` of the calls, and none with under half of that.

    A frequent-items sketch tracking k items has an error of at most 3.5 / k of the row count,
    regardless of row order. It is sized for an error of ``min_share / 4``, and the filter
    threshold is ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(3.5 / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    sketch = expr(f"approx_top_k_accumulate(lead_id, {max_items_tracked})")
    partial_sketches = (
        call_log.where(col("lead_id").isNotNull())
        .select("lead_id", pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group"))
        .groupBy("group")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
    )
    top_leads = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    # Group by a constant so that an empty log yields no rows; combining zero sketches would fail.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(F.sum("n").alias("all_calls"), top_leads.alias("top"))
        .select("all_calls", inline("top").alias("lead_id", "calls"))
        .where(col("calls") >= 0.75 * min_share * col("all_calls"))
        .drop("all_calls")
    )


def approx_lead_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct leads called per source, daily and over the trailing four weeks."""
    return estimate_lead_reach(read_table(spark, data_dir, "call_log"))


def approx_state_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of daily time in each state, as coaching benchmarks."""
    return estimate_state_time_quantiles(read_table(spark, data_dir, "agent_states"))


def approx_most_called_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter leads, such as placeholders, with a disproportionate share of calls."""
    return find_frequent_leads(read_table(spark, data_dir, "call_log"))
