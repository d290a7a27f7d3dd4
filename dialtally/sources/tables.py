"""Read the contact center's raw tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from dialtally.sources.files import join_path

SCHEMAS = {
    "call_log": (
        "call_id bigint, call_time string, caller string, bonus string, lead_id bigint, "
        "lead_source string, note string, logged_at timestamp_ntz"
    ),
    "agent_states": (
        "email string, agent_group string, first_name string, last_name string, work_day string, "
        "after_call_work string, logged_in string, not_ready string, on_call string, "
        "ready string, ringing string, exported_at timestamp_ntz"
    ),
    "timecard_lines": (
        "file_id bigint, line_no bigint, "
        "c0 string, c1 string, c2 string, c3 string, c4 string, c5 string"
    ),
    "login_aliases": "old_login string, new_login string",
    "nicknames": "nickname string, first_name string",
    "export_files": (
        "file_id bigint, site string, week_start date, kind string, "
        "received_at timestamp_ntz, csv_text string"
    ),
}
# Crosstabs have one column per call outcome, so their schemas are inferred from the files.
CROSSTABS = ("dial_counts", "contact_counts")

BYTES_PER_MICRO_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from ``data_dir``."""
    path = join_path(data_dir, f"{name}.parquet")
    if name in CROSSTABS:
        return spark.read.option("mergeSchema", True).parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a raw table's files (``path``, ``length``, ``modified``) without opening them."""
    files_df = spark.read.format("binaryFile").load(
        join_path(data_dir, f"{name}.parquet")
    )
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read a subset of a raw table's files, given paths from ``list_table_files``."""
    parent_dir, separator, _ = paths[0].rpartition(f"/{name}.parquet/")
    reader = spark.read.schema(SCHEMAS[name])
    if separator:
        # Set basePath to preserve partition columns encoded in directory names.
        reader = reader.option("basePath", parent_dir + separator)
    return reader.parquet(*(re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Stream a raw table's existing and new files, targeting ``batch_bytes`` per micro-batch."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    glob_pattern = join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(glob_pattern)


class Tables:
    """Expose the raw tables as attributes, loading each lazily on first access."""

    call_log: DataFrame
    dial_counts: DataFrame
    contact_counts: DataFrame
    agent_states: DataFrame
    timecard_lines: DataFrame
    login_aliases: DataFrame
    nicknames: DataFrame
    export_files: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame | None]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Tables:
        """Create an instance backed by the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create an instance from DataFrames already loaded from a catalog or any other source."""
        return cls(dataframes.get)

    def __getattr__(self, name: str) -> DataFrame:
        table = self._open_table(name) if name in SCHEMAS or name in CROSSTABS else None
        if table is None:
            raise AttributeError(f"There is no table {name}")
        return table
