"""Agent ratings adjusted for lead mix, so that easy leads do not inflate a rating.

Each iteration updates every source's rate to its sets per rating-weighted call, then every agent's
rating to ``(sets + 1) / (expected_sets + 1)``, where expected sets sum the source rates of the
agent's calls. The call log is read once; the iterations use counts per agent and source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from dialtally.domain import calls
from dialtally.operators.aggregates import sum_columns
from dialtally.operators.joins import lookup_join
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

NUM_ITERATIONS = 20
MAX_INLINED_SOURCES = 1000


def _rating() -> Column:
    return ((col("sets") + 1) / (col("expected_sets") + 1)).alias("rating")


def fit_adjusted_ratings(
    call_log: DataFrame,
    login_aliases: DataFrame,
    passes: int = NUM_ITERATIONS,
    few_sources: int = MAX_INLINED_SOURCES,
) -> DataFrame:
    """Fit ratings, returning ``agent``, ``calls``, ``sets``, ``expected_sets`` and ``rating``.

    With at most ``few_sources`` sources, rates are inlined in the query plan and each iteration
    shuffles very little. Sources are free text, so higher cardinalities fall back to joins.
    """
    if passes < 1:
        raise ValueError("Ratings need at least one pass")
    labelled_calls = calls.label_calls(call_log.where(col("caller").isNotNull()))
    agent_source_counts = materialize(
        calls.count_calls_by_agent(labelled_calls, login_aliases, ["source"])
    )
    source_totals_df = agent_source_counts.groupBy("source").agg(
        *sum_columns("calls", "sets")
    )
    source_totals = source_totals_df.limit(few_sources + 1).collect()
    if 0 < len(source_totals) <= few_sources:
        return _fit_with_inlined_rates(
            agent_source_counts, sorted(source_totals), passes
        )
    return _fit_with_joined_rates(agent_source_counts, passes if source_totals else 1)


def _fit_with_inlined_rates(
    agent_source_counts: DataFrame, source_totals: list[tuple], passes: int
) -> DataFrame:
    source_names, source_calls, source_sets = zip(*source_totals)
    source_index = (
        array_position(lit(list(source_names)), col("source")).cast("int") - 1
    )
    lead_mix = sort_array(
        collect_list(struct(source_index.alias("index"), col("calls").alias("n")))
    )
    agents = materialize(
        agent_source_counts.groupBy("agent").agg(
            *sum_columns("calls", "sets"), lead_mix.alias("mix")
        )
    )

    def compute_ratings(weighted_calls: list[float]) -> DataFrame:
        rates_sql = ", ".join(
            f"{sets / n!r}D" for sets, n in zip(source_sets, weighted_calls)
        )
        expected_sql = f"aggregate(mix, 0D, (so_far, m) -> so_far + m.n * array({rates_sql})[m.index])"
        return agents.withColumn("expected_sets", expr(expected_sql)).select(
            "*", _rating()
        )

    ratings = compute_ratings(list(source_calls))
    for _ in range(passes - 1):
        by_source = ratings.select("rating", inline("mix")).groupBy("index")
        ratings = compute_ratings(
            [n for _, n in sorted(by_source.agg(expr("sum(n * rating)")).collect())]
        )
    return ratings.drop("mix")


def _fit_with_joined_rates(agent_source_counts: DataFrame, passes: int) -> DataFrame:
    counts_with_rating = agent_source_counts.withColumn("rating", lit(1.0))
    for _ in range(passes):
        rate = expr("sum(sets) / sum(calls * rating) AS rate")
        source_rates = materialize(counts_with_rating.groupBy("source").agg(rate))
        ratings = materialize(
            lookup_join(agent_source_counts, source_rates, ["source"])
            .groupBy("agent")
            .agg(
                *sum_columns("calls", "sets"),
                expr("sum(calls * rate) AS expected_sets"),
            )
            .select("*", _rating())
        )
        counts_with_rating = lookup_join(
            agent_source_counts, ratings.select("agent", "rating"), ["agent"]
        )
    return ratings


def lead_mix_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate agents by jointly fitting agent skill and each lead source's set rate."""
    tables = Tables.in_folder(spark, data_dir)
    return fit_adjusted_ratings(tables.call_log, tables.login_aliases)
