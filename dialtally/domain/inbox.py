"""The inbox of weekly CSV exports from the branches, one row per received file.

A batch is keyed by site and week. A resent file supersedes earlier files of the same batch and kind.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, octet_length

from dialtally.operators.aggregates import get_latest_rows
from dialtally.sources.csv_text import with_header

BATCH_KEYS = ("site", "week_start")
EXPORT_KEYS = (*BATCH_KEYS, "kind")
VERSION_ORDER = ("received_at", "file_id")
FILE_METADATA_SCHEMA = "site string, week_start date, kind string, received_at timestamp_ntz, file_id bigint"


def in_own_week(day: Column) -> Column:
    """Check whether a date falls within the week of the row's batch."""
    return day.between(col("week_start"), date_add("week_start", 6))


def filter_by_kind(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the files of the given kinds, including superseded versions."""
    return files.where(col("kind").isin(*kinds))


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Select each file's metadata columns without reading its content."""
    return files.select(*EXPORT_KEYS, *VERSION_ORDER)


def get_latest_file_metadata(files: DataFrame) -> DataFrame:
    """Return the metadata of the most recently received file per batch and kind."""
    return get_latest_rows(select_file_metadata(files), EXPORT_KEYS, VERSION_ORDER)


def filter_by_file_ids(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return the files whose ``file_id`` appears in ``selected_files``."""
    return files.join(selected_files.select("file_id"), "file_id", "left_semi")


def get_latest_files(export_files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each batch's latest files of the given kinds, selected using metadata only."""
    files = filter_by_kind(export_files, kinds)
    return filter_by_file_ids(files, get_latest_file_metadata(files))


def extract_file_headers(files: DataFrame) -> DataFrame:
    """Return each file's metadata, ``header`` and size in ``bytes``, dropping its content."""
    size = octet_length("csv_text").alias("bytes")
    return with_header(files).select(*EXPORT_KEYS, *VERSION_ORDER, "header", size)
