"""Order-dependent transformations that scale to groups of any size.

A window function processes each group in a single task. These operators split large groups into
contiguous slices, process them in parallel and exchange only one or two boundary rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from dialtally.sources.scratch import materialize

SLICE_COLUMN = "_slice"
LINES_PER_CHUNK = 65_536


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over all rows before the current row in its group."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over all rows up to and including the current row in its group."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_range_slice(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a range partition ID that is non-decreasing in each group's sort order.

    Range boundaries adapt to the data distribution, provided that ``order_by`` has few ties. They
    are stable across task retries, but Spark resamples them each time the DataFrame is evaluated,
    so use the result only once or materialize it first.
    """
    return df.repartitionByRange(*partition_by, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add named running aggregates (``F.sum`` or ``F.max``) that include the current row.

    ``order_by`` must be unique within a group. ``partition_by`` and summed values must be non-null.
    """
    sliced = materialize(with_range_slice(df, partition_by, order_by))
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    ]
    prefix_aggs = [
        agg_fn(col(name))
        .over(preceding_rows_window(partition_by, [SLICE_COLUMN]))
        .alias(name)
        for name, (agg_fn, _) in aggregates.items()
    ]
    prefix_df = (
        sliced.groupBy(*partition_by, SLICE_COLUMN)
        .agg(*partial_aggs)
        .select(*partition_by, SLICE_COLUMN, *prefix_aggs)
    )

    def build_running_aggregate(name: str) -> Column:
        agg_fn, value = aggregates[name]
        slice_agg = agg_fn(value).over(
            cumulative_window([*partition_by, SLICE_COLUMN], order_by)
        )
        return (
            zeroifnull(name) + slice_agg
            if agg_fn is F.sum
            else greatest(name, slice_agg)
        )

    joined = sliced.join(prefix_df, [*partition_by, SLICE_COLUMN])
    return joined.select(
        *df.columns, *(build_running_aggregate(name).alias(name) for name in aggregates)
    )


def with_previous_row(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``lag_cols`` (null for a group's first row).

    ``order_by`` must be unique within a group.
    """
    values = struct(*lag_cols)
    slice_window = Window.partitionBy(*partition_by, SLICE_COLUMN).orderBy(*order_by)
    lagged = with_range_slice(df, partition_by, order_by).withColumns(
        {
            "previous": lag(values).over(slice_window),
            "_next_slice": lead(SLICE_COLUMN).over(slice_window),
        }
    )
    # The first and last rows of a group's slices share a null slice key; interior rows keep theirs.
    is_interior = col("previous").isNotNull() & col("_next_slice").isNotNull()
    boundary_window = Window.partitionBy(
        *partition_by, when(is_interior, col(SLICE_COLUMN))
    ).orderBy(*order_by)
    previous = coalesce("previous", lag(values).over(boundary_window))
    return lagged.withColumn("previous", previous).drop(SLICE_COLUMN, "_next_slice")


def forward_fill(
    df: DataFrame,
    col_name: str,
    partition_by: Sequence[str],
    position_col: str,
    chunk_size: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Fill nulls in ``col_name`` with the last preceding non-null value in the group.

    ``position_col`` must hold integers unique within a group, such as line numbers, so no chunk
    exceeds ``chunk_size`` rows. Values propagate across any number of chunks.
    """
    chunk_keys = [*partition_by, "_chunk"]
    chunked = df.withColumn(
        "_chunk", col(position_col) - pmod(position_col, lit(chunk_size))
    )
    non_null_position = when(col(col_name).isNotNull(), col(position_col))
    prior_chunk_values = (
        chunked.groupBy(*chunk_keys)
        .agg(max_by(col_name, non_null_position).alias("_last"))
        .select(
            *chunk_keys,
            last("_last", True)
            .over(preceding_rows_window(partition_by, ["_chunk"]))
            .alias("_in"),
        )
        .where(col("_in").isNotNull())
    )
    last_non_null = last(col_name, ignorenulls=True).over(
        cumulative_window(chunk_keys, [position_col])
    )
    return (
        chunked.withColumn(col_name, last_non_null)
        .join(prior_chunk_values, chunk_keys, "left")
        .withColumn(col_name, coalesce(col_name, "_in"))
        .select(*df.columns)
    )
