"""Exact ranks, percentiles and medians without sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from dialtally.operators.ordered import (
    SLICE_COLUMN,
    preceding_rows_window,
    with_range_slice,
)
from dialtally.sources.scratch import materialize


def with_rows_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    weight: Column,
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows``: the total weight of preceding rows and of the group."""
    # The constant key keeps the window over slice subtotals partitioned when ``group_cols`` is empty.
    keys = ["_everything", *group_cols]
    sliced = materialize(
        with_range_slice(df, group_cols, order_by).withColumn("_everything", lit(True))
    )
    subtotals = sliced.groupBy(*keys, SLICE_COLUMN).agg(F.sum(weight).alias("_weight"))
    offsets = subtotals.select(
        *keys,
        SLICE_COLUMN,
        F.sum("_weight")
        .over(preceding_rows_window(keys, [SLICE_COLUMN]))
        .alias("_offset"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("group_rows"),
    )
    offset_in_slice = F.sum(weight).over(
        preceding_rows_window([*keys, SLICE_COLUMN], order_by)
    )
    return (
        sliced.join(offsets, [*keys, SLICE_COLUMN])
        .withColumn("rows_before", zeroifnull("_offset") + zeroifnull(offset_in_slice))
        .select(*df.columns, "rows_before", "group_rows")
    )


def with_row_number(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add ``place``, a consecutive 1-based row number over all rows in the given order."""
    counted = with_rows_before(df, [], order_by, lit(1))
    return counted.select((col("rows_before") + 1).alias("place"), *df.columns)


def with_presorted_row_number(df: DataFrame) -> DataFrame:
    """Like ``with_row_number`` for a cached, sorted DataFrame, with no extra sort or shuffle."""
    # monotonically_increasing_id stores the partition ID above a 33-bit row index in the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    indexed = df.withColumns({SLICE_COLUMN: spark_partition_id(), "_index": row_index})
    sizes = dict(indexed.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = lit(list(offsets)).cast("array<bigint>")[col(SLICE_COLUMN)]
    return indexed.select(
        (partition_offset + col("_index")).alias("place"), *df.columns
    )


def compute_value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``ties``, ``rows_before`` and ``group_rows`` per group and distinct non-null value.

    The ``group_cols`` columns must not contain nulls.
    """
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
    )
    return with_rows_before(value_counts, group_cols, [value_col], col("ties"))


def percent_rank() -> Column:
    """Return the fraction of the group's other rows that have a lower value.

    Applies to the output of ``compute_value_distribution``.
    """
    return col("rows_before") / greatest(col("group_rows") - 1, lit(1))


def compute_medians(
    distribution: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col`` from ``compute_value_distribution`` output."""
    # A value is one of the (at most two) middle values if its rank range includes the midpoint.
    midpoint = col("group_rows") / 2
    is_middle = midpoint.between(col("rows_before"), col("rows_before") + col("ties"))
    return (
        distribution.where(is_middle)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias(output_col))
    )


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the descending rank (``place``) and ``group_total`` per group and distinct count.

    Ties share a rank. Counts that sum to N have at most sqrt(2N) + 1 distinct values, so the
    window over them stays small even for a heavily skewed group.
    """
    value_counts = df.groupBy(*group_cols, count_col).agg(count("*").alias("_ties"))
    rows_before = F.sum("_ties").over(
        preceding_rows_window(group_cols, [desc(count_col)])
    )
    group_total = F.sum(col(count_col) * col("_ties")).over(
        Window.partitionBy(*group_cols)
    )
    return value_counts.select(
        *group_cols,
        count_col,
        (zeroifnull(rows_before) + 1).alias("place"),
        group_total.alias("group_total"),
    )
