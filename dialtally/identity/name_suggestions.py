"""Suggest dialer names for payroll names left unmatched by typos or unknown nicknames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, dense_rank, lit, lower, substr, substring

from dialtally.audits.payroll import classify_name_matches
from dialtally.operators.similarity import (
    find_nearest_in_block,
    find_nearest_within_edits,
    find_unresolved_probes,
)
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

COMMON_PREFIX_LENGTH = 3


def suggest_names(matches: DataFrame, top_k: int = 3) -> DataFrame:
    """Suggest up to ``top_k`` dialer-only names per payroll-only name from ``classify_name_matches``.

    Ignoring case, a suggestion has the same last initial and is either within one edit or shares
    the first three characters. Suggestions are ranked by edit distance, with ties broken by name.
    """
    unmatched = materialize(
        matches.where("match_status IN ('payroll_only', 'dialer_only')")
    )
    lower_name = lower("agent_name")
    last_initial = substring(lower_name, -1, 1)

    def build_inputs(blocking_key: Column, text: Column) -> list[DataFrame]:
        return [
            unmatched.where(col("match_status") == status)
            .select("agent_name", text, blocking_key)
            .toDF(role, f"{role}_text", "block")
            for status, role in (
                ("payroll_only", "probe"),
                ("dialer_only", "candidate"),
            )
        ]

    typo_matches = materialize(
        find_nearest_within_edits(
            *build_inputs(last_initial, lower_name), edits=1, count=top_k
        )
    )
    # A common prefix does not affect edit distance, so only the remaining characters are compared.
    probes, candidates = build_inputs(
        concat(last_initial, substring(lower_name, 1, COMMON_PREFIX_LENGTH)),
        substr(lower_name, lit(COMMON_PREFIX_LENGTH + 1)),
    )
    prefix_matches = find_nearest_in_block(
        find_unresolved_probes(probes, typo_matches, top_k), candidates, top_k
    )
    rank_window = Window.partitionBy("probe").orderBy("distance", "candidate")
    return (
        typo_matches.unionByName(prefix_matches)
        .withColumn("place", dense_rank().over(rank_window))
        .where(col("place") <= top_k)
        .select("probe", "place", "candidate", "distance")
        .distinct()
        .toDF("payroll_name", "place", "dialer_name", "distance")
    )


def payroll_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dialer names for the payroll names that the scorecard cannot match."""
    return suggest_names(classify_name_matches(Tables.in_folder(spark, data_dir)))
