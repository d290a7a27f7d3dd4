"""Publish complete outputs, such as a period's report, so that reruns overwrite them safely.

Each output directory is a plain Parquet or CSV table that any reader can open. New data is staged
in a sibling ``_drafts`` directory and swapped in only when complete, so a failed write leaves the
current output intact. The previous output is archived in a sibling ``_earlier`` directory.
"""

import json
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialtally.sources import files
from dialtally.sources.scratch import resolve_output_path

logger = logging.getLogger(__name__)

_COMPLETION_MARKER = "_COMPLETE"
_FORMAT_OPTIONS = {
    "parquet": {},
    # Spreadsheet-style CSV that preserves whitespace, quotes and line breaks inside cells.
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)


def _load(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    return spark.read.load(path, file_format, schema, **_FORMAT_OPTIONS[file_format])


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame backed by the published files.

    Sort order is preserved within each file and across files ordered by name. If ``path`` is a
    non-empty directory without a completion marker, raises ``FileExistsError`` without changing it.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Cannot write {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
    spark = df.sparkSession
    existing_names = files.list_names(spark, path)
    if existing_names and _COMPLETION_MARKER not in existing_names:
        raise FileExistsError(f"{path} holds files that were not published there")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = files.join_path(
        files.get_sibling_path(spark, path, "_drafts"), run_id
    )
    df.write.save(staging_dir, file_format, **_FORMAT_OPTIONS[file_format])
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    files.create_text_file(spark, staging_dir, _COMPLETION_MARKER, json.dumps(metadata))
    if files.exists(spark, path):
        files.move(
            spark,
            path,
            files.join_path(files.get_sibling_path(spark, path, "_earlier"), run_id),
        )
    files.move(spark, staging_dir, path)
    logger.info("Published %s", path)
    return _load(spark, path, file_format, df.schema)


def quarantine_rows(rejected_df: DataFrame, output_dir: str | None, name: str) -> int:
    """Publish rejected rows for manual correction and return their count, warning if nonzero."""
    path = resolve_output_path(rejected_df.sparkSession, output_dir, name)
    # Rebalance to avoid writing one small file per scan task.
    row_count = publish(rejected_df.hint("rebalance"), path).count()
    if row_count:
        logger.warning("%s: %d set aside in %s", name, row_count, path)
    return row_count


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output published at ``path`` with its original schema."""
    marker_path = files.join_path(path, _COMPLETION_MARKER)
    if not files.exists(spark, marker_path):
        raise FileNotFoundError(f"Nothing has been published in {path}")
    metadata = json.loads(files.read_text(spark, marker_path))
    return _load(
        spark, path, metadata["format"], StructType.fromJson(metadata["schema"])
    )
