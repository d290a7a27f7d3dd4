"""Bonus payouts for sets, and sampling of sets for supervisor review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, least, lit, row_number, xxhash64

from dialtally.domain.calls import get_claimed_sets
from dialtally.functions.numbers import parse_cents
from dialtally.functions.times import week_start
from dialtally.operators.aggregates import sum_columns
from dialtally.sources.reports import publish
from dialtally.sources.scratch import materialize, resolve_output_path
from dialtally.sources.tables import Tables

AGENT_WEEK = ("agent", "week_start")


def price_sets(call_log: DataFrame, login_aliases: DataFrame) -> DataFrame:
    """Return each claimed set with its week and ``bonus_cents`` (null if unparseable)."""
    return get_claimed_sets(call_log, login_aliases, ["bonus"]).withColumns(
        {
            "week_start": week_start(col("call_day")),
            "bonus_cents": parse_cents(col("bonus")),
        }
    )


def compute_weekly_payouts(priced_sets: DataFrame) -> DataFrame:
    """Aggregate the set count, exact bonus in cents and held set count per agent and week."""
    return priced_sets.groupBy(*AGENT_WEEK).agg(
        count("*").alias("sets"),
        *sum_columns("bonus_cents"),
        count_if(col("bonus_cents").isNull()).alias("held_sets"),
    )


def sample_for_review(
    sets: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` claimed sets per agent and week.

    Selects the calls with the lowest ``call_id`` hashes, so the sample is deterministic regardless
    of row order. ``weight`` is the number of sets that each sampled call represents.
    """
    weekly = sets.select(
        "call_id", "agent", week_start(col("call_day")).alias("week_start")
    )
    sample_window = Window.partitionBy(*AGENT_WEEK).orderBy(
        xxhash64(lit(seed), "call_id"), "call_id"
    )
    # Spark also applies the row_number filter before the shuffle, limiting skew from shared logins.
    sampled = weekly.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= sample_size
    )
    group_sizes = weekly.groupBy(*AGENT_WEEK).agg(count("*").alias("group_sets"))
    weight = col("group_sets") / least("group_sets", lit(sample_size))
    return sampled.join(group_sizes, list(AGENT_WEEK)).select(
        *weekly.columns, "group_sets", weight.alias("weight")
    )


def bonus_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each agent's weekly bonuses and write sets with unparseable amounts to a review table."""
    tables = Tables.in_folder(spark, data_dir)
    priced_sets = materialize(price_sets(tables.call_log, tables.login_aliases))
    held_sets = priced_sets.where(col("bonus_cents").isNull()).drop("bonus_cents")
    publish(
        held_sets.hint("rebalance"),
        resolve_output_path(spark, output_dir, "held_bonuses"),
    )
    return compute_weekly_payouts(priced_sets)


def call_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, reproducible sample of each agent's weekly sets."""
    tables = Tables.in_folder(spark, data_dir)
    return sample_for_review(get_claimed_sets(tables.call_log, tables.login_aliases))
