"""Helpers for building small test inputs."""

import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(schema: str, records: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records), struct_type)


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str,
) -> list:
    """Apply a column function to each value and return the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def split_table_randomly(data_dir: str, table: str, num_parts: int) -> list[pa.Table]:
    """Split a raw table into random parts, so that updates often precede the original records."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    shuffled_indices = random.Random(7).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    return [
        arrow_table.take(shuffled_indices[part::num_parts]) for part in range(num_parts)
    ]


def append_parquet_file(data_dir: Path, table: str, arrow_table: pa.Table) -> str:
    """Add a Parquet file to a raw table's folder and return the file's path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    temp_path = table_dir / f"_{path.name}"
    pq.write_table(arrow_table, temp_path)
    return str(temp_path.rename(path))
