"""One-to-one matching of two DataFrames on a numeric value that is close for true matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

from dialtally.operators.aggregates import union_by_name
from dialtally.operators.joins import lookup_join
from dialtally.operators.ordered import with_running_aggregates
from dialtally.sources.scratch import materialize


def pair_by_value_order(left: DataFrame, right: DataFrame) -> DataFrame:
    """Match rows one-to-one within each ``key``, preserving the order of their non-null ``figure``.

    Both inputs have ``key``, a unique ``id`` and ``figure``. Each row on a key's smaller side is
    matched to a distinct row with the nearest value, subject to the ordering constraint. Sides of
    equal size are therefore matched by rank, which minimizes the total difference.

    Returns ``left_id``, ``right_id`` and ``rivals``, the row count of the key's larger side. Uses a
    range-partitioned sort instead of pairwise comparison, so the same logic applies at any key size.
    """
    counted = materialize(_union_with_running_counts(left, right))
    larger_side = counted.where("is_many").selectExpr(
        "key", "many_so_far AS seat", "id AS partner", "figure AS seat_figure"
    )
    smaller_side = counted.where("NOT is_many").withColumn(
        "seat", col("many_so_far") + 1
    )
    # Row n of the smaller side matches row n + offset of the larger, where offset counts the rows
    # skipped to reach the nearest value. It never decreases and is capped at the size difference.
    is_next_closer = (
        "figure_below IS NULL OR seat_figure - figure < figure - figure_below"
    )
    desired_offset = expr(f"many_so_far + if({is_next_closer}, 1, 0) - few_so_far")
    with_next_value = lookup_join(
        smaller_side, larger_side.drop("partner"), ["key", "seat"]
    )
    with_offset = with_running_aggregates(
        with_next_value, ["key"], ["few_so_far"], {"wanted": (F.max, desired_offset)}
    )
    match_rank = expr("few_so_far + least(greatest(wanted, 0), spare)")
    return (
        with_offset.withColumn("seat", match_rank)
        .join(larger_side.drop("seat_figure"), ["key", "seat"])
        .selectExpr(
            "if(is_left, id, partner) left_id",
            "if(is_left, partner, id) right_id",
            "rivals",
        )
    )


def _union_with_running_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both sides, flag each key's larger side and add running counts per side in value order."""
    combined = materialize(
        union_by_name(
            left.withColumn("is_left", lit(True)),
            right.withColumn("is_left", lit(False)),
        )
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    key_sizes = combined.groupBy("key").agg(
        greatest(left_count, right_count).alias("rivals"),
        F.abs(left_count - right_count).alias("spare"),
        (left_count > right_count).alias("left_is_many"),
    )
    is_larger_side = col("is_left") == col("left_is_many")
    running_aggs = {
        "many_so_far": (F.sum, is_larger_side.cast("bigint")),
        "few_so_far": (F.sum, (~is_larger_side).cast("bigint")),
        "figure_below": (F.max, when(is_larger_side, col("figure"))),
    }
    with_sizes = lookup_join(combined, key_sizes, ["key"]).withColumn(
        "is_many", is_larger_side
    )
    return with_running_aggregates(
        with_sizes, ["key"], ["figure", "is_left", "id"], running_aggs
    )
