"""CSV held in a string column, split into records and cells by native expressions.

Exports differ in their columns from file to file, so a record is an array of ``cells`` that is
read through its own file's ``header``. A quoted cell may hold commas, line breaks and doubled
quotes. Empty lines are no records. The cells stay as they were written until ``cell_value`` is
asked for one, which keeps the work per record inside whole-stage code generation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from dialtally.operators.columns import with_column_evaluated_once
from dialtally.operators.sizing import get_shuffle_partitions

RECORDS_PER_RUN = 10_000

_BYTE_ORDER_MARK = "\ufeff"
# The groups repeat possessively, so matching takes linear time and no stack on long cells.
_QUOTED_PATTERN = r'"(?:[^"]+|"")*+"?+'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_COMMA_AND_CELL_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*)"


def split_cells(record: Column) -> Column:
    """The cells of one record as an array, with their quotes still on."""
    around_quotes = regexp_extract_all(
        concat(lit(","), record), lit(_COMMA_AND_CELL_PATTERN), 1
    )
    return when(record.contains('"'), around_quotes).otherwise(split(record, ","))


def cell_value(cell: Column) -> Column:
    """A cell's text, unquoted but never trimmed; null if it is empty."""
    unquoted = regexp_replace(substr(cell, lit(2)), '"("?)', "$1")
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def cell_at(index: Column | int) -> Column:
    """The value of one of a record's ``cells``, counted from 0; null if there is no such cell."""
    return cell_value(get("cells", index))


def header_cells(record: Column) -> Column:
    """The values of all cells of a record, as an array."""
    return transform(split_cells(record), cell_value)


def with_header_positions(headers: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Note where each heading first stands in ``header``, once for all records under it."""
    positions = transform(
        lit(list(headings.values())).cast("array<string>"),
        lambda heading: array_position("header", heading).cast("int") - 1,
    )
    return headers.withColumn("_positions", positions)


def with_named_cells(records: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """After ``with_positions``: add a column for each name, null where its heading is absent."""
    named = {name: cell_at(col("_positions")[at]) for at, name in enumerate(headings)}
    return records.withColumns(named).drop("_positions")


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """The records of a file's text as an array, as they were written."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD_PATTERN), 0)


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``: the values of the first record in ``csv_text``, null for an empty file."""
    first_record = regexp_extract(_strip_bom(col("csv_text")), _RECORD_PATTERN, 0)
    header = when(col("_first") != "", header_cells(col("_first")))
    return with_column_evaluated_once(
        files.withColumn("_first", first_record), "header", header
    ).drop("_first")


def _repartition_record_chunks(files: DataFrame) -> DataFrame:
    """Deal each file's ``_records`` out to many tasks, in runs that start at ``_offset``."""
    offsets = sequence(lit(0), size("_records"), lit(RECORDS_PER_RUN))
    runs = files.withColumn("_offset", explode(offsets)).withColumn(
        "_records", F.slice("_records", col("_offset") + 1, RECORDS_PER_RUN)
    )
    return runs.repartition(get_shuffle_partitions(files), "file_id", "_offset")


def explode_records(files: DataFrame, all_small: bool = False) -> DataFrame:
    """Replace ``csv_text`` with a row per record: ``record_no``, from 1, and ``cells``.

    Unless the files are known to be ``all_small``, the task that reads one only cuts it into
    records. Splitting those, and all later work, is shared out by ``file_id`` and position.
    """
    kept = [name for name in files.columns if name != "csv_text"]
    records = split_records(col("csv_text"))
    cut = with_column_evaluated_once(files, "_records", records).select(
        *kept, "_records"
    )
    runs = (
        cut.withColumn("_offset", lit(0))
        if all_small
        else _repartition_record_chunks(cut)
    )
    exploded = runs.select(
        *kept, "_offset", posexplode("_records").alias("_index", "_record")
    )
    with_cells = with_column_evaluated_once(
        exploded, "cells", split_cells(col("_record"))
    )
    return with_cells.select(*kept, expr("_offset + _index + 1L AS record_no"), "cells")


def explode_data_records(files: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """The records after each file's ``header``, with a column for each name in ``headings``."""
    records = explode_records(with_header_positions(with_header(files), headings))
    return with_named_cells(records.where(col("record_no") > 1), headings)
