"""Helpers for selecting, adding and casting columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter on it, so a parsed timestamp that is
    compared with both bounds of a period is parsed three times. A generator blocks this inlining,
    and exploding a one-element array stays inside whole-stage code generation.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def numeric_column_names(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def drop_null_columns(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Drop the columns in ``candidates`` that are entirely null. Triggers one count job."""
    if not candidates:
        return df
    non_null_counts = df.selectExpr(
        *(f"count({quoted(name)})" for name in candidates)
    ).first()
    return df.drop(
        *(name for name, count in zip(candidates, non_null_counts) if count == 0)
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, preserving nulls. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: col(quoted(name)).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )
