"""Read CSV files with Spark's CSV source, preserving record order and using per-file headers.

The same parsing rules apply at every file size: a quote opens a quoted cell only at the start of a
cell, so the inch mark in ``5" pipe`` is literal text. Because quoted cells may contain line breaks,
each file is read by a single task. Files are parsed once and materialized to scratch space, and
records are not shuffled as long as the file list is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    when,
    zeroifnull,
)

from dialtally.operators.joins import lookup_join
from dialtally.sources.scratch import materialize

# Set lineSep explicitly because auto-detection would also normalize line breaks inside cells.
_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "recursiveFileLookup": True,
}


def _cell_names(width: int) -> list[str]:
    return [f"_c{index}" for index in range(width)]


def _strip_carriage_return(cell: str, next_cell: str) -> str:
    """Build SQL that strips the carriage return a CRLF leaves on a record's last cell."""
    is_line_end = f"endswith({cell}, '\\r') AND {next_cell} IS NULL"
    return f"if({is_line_end}, nullif(left({cell}, length({cell}) - 1), ''), {cell}) AS {cell}"


def _read_records(spark: SparkSession, paths: list[str], width: int) -> DataFrame:
    """Read each record's first ``width`` cells, along with ``read_order`` and ``most_cells``."""
    cells = _cell_names(width)
    schema = ", ".join(f"{name} string" for name in (*cells, "_misfit"))
    records = spark.read.options(**_CSV_OPTIONS).csv(
        paths, schema, columnNameOfCorruptRecord="_misfit"
    )
    is_empty_line = col(cells[0]).eqNullSafe("\r") & (concat_ws("", *cells) == "\r")
    # Materialize immediately because a second scan could generate different IDs.
    return materialize(
        records.where(~is_empty_line).selectExpr(
            "_metadata.file_path AS file_id",
            "monotonically_increasing_id() AS read_order",
            f"coalesce(regexp_count(_misfit, ',') + 1, {width}) AS most_cells",
            *map(_strip_carriage_return, cells, [*cells[1:], "NULL"]),
        )
    )


def _find_first_records(records: DataFrame) -> DataFrame:
    return materialize(
        records.groupBy("file_id").agg(F.min("read_order").alias("first_read"))
    )


def _number_records(
    records: DataFrame, files: DataFrame, width: int, *extra_cols: Column | str
) -> DataFrame:
    record_no = (col("read_order") - col("first_read") + 1).alias("record_no")
    cells = array(*_cell_names(width)).alias("cells")
    return lookup_join(records, files, ["file_id"]).select(
        "file_id", record_no, cells, *extra_cols
    )


def read_headerless_csv(
    spark: SparkSession, path: str | Sequence[str], width: int
) -> DataFrame:
    """Read headerless CSV files into rows of ``file_id``, ``record_no`` and ``cells``.

    ``file_id`` is the file path and ``record_no`` is 1-based; empty lines are skipped.
    ``cells`` has ``width`` elements, with null for empty or missing values.
    """
    records = _read_records(
        spark, [path] if isinstance(path, str) else list(path), width
    )
    return _number_records(records, _find_first_records(records), width)


def read_csv_with_header(
    spark: SparkSession, path: str | Sequence[str], header_mapping: Mapping[str, str]
) -> DataFrame:
    """Read CSV files like ``read_headerless_csv``, using each file's first record as ``header``.

    ``header_mapping`` maps output column names to CSV header names. Each column takes the cell
    under the first matching header, or null if the file has no such header.
    """
    paths = [path] if isinstance(path, str) else list(path)
    # Infer the width from one file's header, and re-read only if another header may be wider.
    width = 0
    max_width = len(spark.read.options(**_CSV_OPTIONS).csv(paths).columns) or 1
    while max_width > width:
        width = max_width
        records = _read_records(spark, paths, max_width)
        header_ids = _find_first_records(records).select(
            col("first_read").alias("read_order")
        )
        header = array(*_cell_names(width))
        positions = [
            array_position(header, header_name) - 1
            for header_name in header_mapping.values()
        ]
        files = materialize(
            records.join(header_ids, "read_order").select(
                "file_id",
                col("read_order").alias("first_read"),
                col("most_cells").alias("header_cells"),
                header.alias("header"),
                array(*positions).cast("array<int>").alias("places"),
            )
        )
        position_aggs = [
            collect_set(col("places")[index]) for index in range(len(header_mapping))
        ]
        max_width, *used_positions = files.agg(
            zeroifnull(F.max("header_cells")), *position_aggs
        ).first()

    def resolve_column(index: int) -> Column:
        """Select a header's cell, referencing only positions in use to allow column pruning."""
        candidates = (
            when(col("places")[index] == pos, col(f"_c{pos}"))
            for pos in used_positions[index]
            if pos >= 0
        )
        return coalesce(*candidates, lit(None).cast("string"))

    mapped_cols = [
        resolve_column(index).alias(name) for index, name in enumerate(header_mapping)
    ]
    return _number_records(records, files, width, "header", *mapped_cols).where(
        col("record_no") > 1
    )
