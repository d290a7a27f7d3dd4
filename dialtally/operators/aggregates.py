"""Counts, sums and deduplication. All partially aggregate hot keys before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, expr, lit, max_by, struct

from dialtally.operators.columns import quoted


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the ``total`` of each named column, aliased to its original name."""
    return [total(quoted(name)).alias(name) for name in names]


def row_total(names: Sequence[str]) -> Column:
    """Sum the named columns row-wise, treating null as 0. Return 0 if there are no columns.

    Terms are added pairwise, so a thousand columns give an expression tree only ten levels deep.
    """
    terms = [f"coalesce({quoted(name)}, 0L)" for name in names] or ["0L"]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return expr(terms[0])


def array_total(counts: Column | str) -> Column:
    """Sum an array of bigints, treating null elements as 0."""
    zero = lit(0).cast("bigint")
    return aggregate(counts, zero, lambda acc, count: acc + coalesce(count, zero))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation can replace a chain of full outer joins on the same key.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_per_key(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per key as ``output_col``, excluding rows with a null key."""
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias(output_col))
    )


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Sum the named columns per key with ``sum_columns``, excluding rows with a null key."""
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(*sum_columns(*names))


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the latest as ordered by ``version_cols``.

    The latest row is kept intact, including its nulls. Every column of ``rows`` is shuffled, so
    select only the required columns first.
    """
    payload = struct(*(name for name in rows.columns if name not in keys))
    sort_key = col(version_cols[0]) if len(version_cols) == 1 else struct(*version_cols)
    latest_df = rows.groupBy(*keys).agg(max_by(payload, sort_key).alias("_row"))
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
