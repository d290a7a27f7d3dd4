"""Helpers for comparing Spark results with each other and with the SQL definitions."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from dialtally.definitions import get_sql_definition
from dialtally.sources.tables import CROSSTABS, SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, *CROSSTABS):
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or list as plain tuples in a canonical order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match those of ``sql`` run on the tables in ``data_dir``."""
    with open_database(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def assert_survives_shuffle_output_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that a job's result is unchanged after recomputing one lost map output per shuffle."""
    spark_context = spark.sparkContext._jsc.sc()
    tracker = spark_context.env().mapOutputTracker()
    block_manager_id = spark_context.env().blockManager().blockManagerId()

    first_shuffle_id = spark_context.newShuffleId()
    result = job()
    baseline_rows = result.collect()
    shuffle_ids = range(first_shuffle_id, spark_context.newShuffleId())

    def count_map_outputs() -> list[int]:
        return list(map(tracker.getNumAvailableOutputs, shuffle_ids))

    for shuffle_id in filter(tracker.getNumAvailableOutputs, shuffle_ids):
        tracker.unregisterMapOutput(
            shuffle_id,
            tracker.getNumAvailableOutputs(shuffle_id) // 2,
            block_manager_id,
        )
    counts_after_loss = count_map_outputs()
    assert_same_rows(result.collect(), baseline_rows)
    assert any(
        current > previous
        for current, previous in zip(count_map_outputs(), counts_after_loss)
    )


def run_query(sql: str, data_dir: str, **views: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return its rows. ``views`` maps view names to definition names."""
    with open_database(data_dir) as connection:
        for view_name, definition_name in views.items():
            connection.sql(get_sql_definition(definition_name)).create_view(view_name)
        return connection.sql(sql).fetchall()


def get_executed_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final AQE plan."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[column] + 1,
                    costs[-1] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]
