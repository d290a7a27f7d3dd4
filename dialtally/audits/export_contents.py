"""Column profiling and schema checks for the raw CSV exports in the inbox."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_except,
    col,
    collect_set,
    count,
    create_map,
    explode,
    inline,
    lag,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from dialtally.domain import inbox
from dialtally.functions.numbers import parse_count, parse_number
from dialtally.operators.aggregates import get_latest_rows
from dialtally.operators.joins import lookup_join
from dialtally.sources import exports
from dialtally.sources.csv_text import explode_records, cell_at, cell_value, with_header
from dialtally.sources.reports import quarantine_rows
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import read_table


def profile_columns(files: DataFrame) -> DataFrame:
    """Return one row per file and column with its inferred type: numeric, text or empty.

    A column with any non-numeric value is classified as text.
    """
    # Keep the header record so that columns of header-only files are still reported.
    cells = explode_records(with_header(files)).select(
        "file_id",
        "record_no",
        "cells",
        posexplode("header").alias("index", "column_name"),
    )
    cell = when(col("record_no") > 1, cell_at(col("index")))
    inferred_type = (
        when(col("filled_cells") == 0, "empty")
        .when(col("filled_cells") == col("number_cells"), "numeric")
        .otherwise("text")
    )
    return (
        cells.groupBy("file_id", (col("index") + 1).alias("column_no"), "column_name")
        .agg(
            count(cell).alias("filled_cells"),
            count(parse_number(cell)).alias("number_cells"),
        )
        .withColumn("inferred_type", inferred_type)
    )


def compare_inferred_and_declared_totals(files: DataFrame) -> DataFrame:
    """Compare each crosstab record's totals over inferred numeric and declared count columns.

    The totals differ when type inference selects the wrong columns, such as including a numeric
    phone extension or excluding an outcome because of one text cell. Files are parsed only once,
    and each record's non-null cells are materialized.
    """

    def parse_cell(cell: Column, index: Column) -> Column:
        number = parse_number(cell).alias("number")
        return when(cell.isNotNull(), struct(index.alias("index"), number))

    values = transform(F.slice("cells", 1, size("header")), cell_value)
    non_null_cells = array_compact(transform(values, parse_cell)).alias("filled")
    records = materialize(
        exports.parse_crosstabs(files).select(
            "file_id", "record_no", "email", "n_all", non_null_cells
        )
    )
    text_cells = records.select("file_id", inline("filled")).where(
        col("number").isNull()
    )
    text_columns = text_cells.groupBy("file_id").agg(
        collect_set("index").alias("text_columns")
    )

    def in_numeric_column(cell: Column) -> Column:
        return ~array_contains("text_columns", cell["index"]).eqNullSafe(True)

    return lookup_join(records, materialize(text_columns), ["file_id"]).select(
        "file_id",
        "record_no",
        "email",
        _sum_array(F.filter("filled", in_numeric_column)["number"]).alias(
            "numeric_total"
        ),
        col("n_all").alias("count_total"),
    )


def _sum_array(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def recover_decimal_counts(
    files: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Sum the counts in each crosstab record, accepting decimal values such as ``5.0``.

    ``calls`` sums all numeric values in the count columns. ``recovered_cells`` counts the numeric
    values that ``parse_count`` rejects, and ``rejected_cells`` counts the non-numeric values.
    Non-numeric cells are quarantined in ``rejected_count_cells`` and their count is logged; other
    values in the same column are unaffected.
    """
    numbers = transform("outcomes.cell", parse_number)
    num_strict_counts = size(array_compact(transform("outcomes.cell", parse_count)))
    num_recovered = (size(array_compact(numbers)) - num_strict_counts).cast("bigint")
    non_numeric_cells = F.filter(
        "outcomes", lambda outcome: parse_number(outcome["cell"]).isNull()
    )
    records = materialize(
        exports.parse_crosstabs(files)
        .withColumn("outcomes", exports.outcome_cells())
        .select(
            "file_id",
            "record_no",
            "email",
            _sum_array(numbers).alias("calls"),
            num_recovered.alias("recovered_cells"),
            non_numeric_cells.alias("rejected"),
        )
    )
    rejected = records.select("file_id", "record_no", inline("rejected"))
    quarantine_rows(rejected, output_dir, "rejected_count_cells")
    return records.withColumn("rejected_cells", size("rejected").cast("bigint")).drop(
        "rejected"
    )


def detect_header_changes(export_files: DataFrame) -> DataFrame:
    """Return columns added or removed since a site's previous non-empty export of the same kind."""
    headers = inbox.extract_file_headers(
        inbox.filter_by_kind(export_files, exports.KINDS_WITH_HEADER)
    )
    latest = get_latest_rows(headers, inbox.EXPORT_KEYS, inbox.VERSION_ORDER).where(
        "header IS NOT NULL"
    )
    week_window = Window.partitionBy("site", "kind").orderBy("week_start")
    changes = create_map(
        lit("added"),
        array_except("header", "previous.header"),
        lit("removed"),
        array_except("previous.header", "header"),
    )
    return (
        latest.withColumn(
            "previous", lag(struct("week_start", "header")).over(week_window)
        )
        .select("*", explode(changes).alias("change_type", "headings"))
        .select(
            "site",
            "kind",
            "week_start",
            explode(array_compact("headings")).alias("column_name"),
            col("previous.week_start").alias("previous_week"),
            "change_type",
        )
    )


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for every export with a header, including superseded versions."""
    export_files = read_table(spark, data_dir, "export_files")
    return profile_columns(
        inbox.filter_by_kind(export_files, exports.KINDS_WITH_HEADER)
    )


def numeric_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest crosstabs' row totals over inferred numeric and declared count columns."""
    export_files = read_table(spark, data_dir, "export_files")
    return compare_inferred_and_declared_totals(
        inbox.get_latest_files(export_files, exports.CROSSTAB_KINDS)
    )


def export_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: columns added to or removed from a site's exports between weeks."""
    return detect_header_changes(read_table(spark, data_dir, "export_files"))
