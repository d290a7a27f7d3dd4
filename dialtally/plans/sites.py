"""Scorecards per site and week, built directly from the raw exports in the inbox."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from dialtally.domain import inbox
from dialtally.domain.inbox import BATCH_KEYS
from dialtally.functions.numbers import percentage
from dialtally.operators.aggregates import total
from dialtally.operators.sizing import fits_broadcast
from dialtally.plans.activity import previous_week_value
from dialtally.plans.scorecard import build_scorecard, build_scorecard_sides
from dialtally.plans.scorecard_sums import aggregate_by_name
from dialtally.sources import exports
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

# Files up to this size are not worth splitting across tasks.
SMALL_FILE_BYTES = 4 * 2**20


def validate_batches(export_files: DataFrame) -> DataFrame:
    """Report each batch's missing or broken exports and whether the batch is runnable.

    An export is broken if its latest file is empty or lacks a required header. ``file_ids``
    lists the latest files of the five export kinds, and ``largest_file`` is a size in bytes. Only
    the first record of each file is parsed.
    """
    is_broken = when(col("header").isNull(), True)
    for kind in exports.KINDS:
        has_missing_headers = size(exports.missing_headers(kind)) > 0
        is_broken = is_broken.when(col("kind") == kind, has_missing_headers)
    latest_file = F.max(
        struct(*inbox.VERSION_ORDER, is_broken.alias("is_broken"), "bytes")
    )
    files_by_export = inbox.extract_file_headers(export_files).groupBy(
        *inbox.EXPORT_KEYS
    )
    is_required = col("kind").isin(*exports.KINDS)

    def collect_sorted(col_name: str, condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col(col_name))))

    missing = array_except(
        lit(sorted(exports.KINDS)), collect_sorted("kind", is_required)
    )
    broken = collect_sorted("kind", is_required & col("current.is_broken"))
    return (
        files_by_export.agg(count("*").alias("files"), latest_file.alias("current"))
        .groupBy(*BATCH_KEYS)
        .agg(
            F.sum("files").alias("file_count"),
            array_join(missing, ",").alias("missing_kinds"),
            array_join(broken, ",").alias("broken_kinds"),
            (size(missing) + size(broken) == 0).alias("runnable"),
            collect_sorted("current.file_id", is_required).alias("file_ids"),
            F.max("current.bytes").alias("largest_file"),
        )
    )


def with_export_files(tables: Tables, export_files: DataFrame) -> Tables:
    """Combine the lookup tables from ``tables`` with the given subset of export files."""
    lookups = {"login_aliases": tables.login_aliases, "nicknames": tables.nicknames}
    return Tables.of(export_files=export_files, **lookups)


def load_batch_tables(tables: Tables, batches: DataFrame) -> Tables:
    """Load scorecard inputs for runnable ``batches``, which must be validated and materialized."""
    runnable = batches.where("runnable")
    file_ids = runnable.select(explode("file_ids").alias("file_id"))
    files = inbox.filter_by_file_ids(tables.export_files, file_ids)
    # A shuffle join already distributes the files, unless one is too large for a single task.
    is_large = col("largest_file") > SMALL_FILE_BYTES
    is_distributed = not fits_broadcast(file_ids) and runnable.where(is_large).isEmpty()
    parsed = exports.parse_all_kinds(files, all_small=is_distributed)
    return Tables.of(
        **parsed, login_aliases=tables.login_aliases, nicknames=tables.nicknames
    )


def batch_scorecards(tables: Tables, batches: DataFrame) -> DataFrame:
    """Build the scorecards for all runnable batches in a single query plan."""
    return build_scorecard(
        load_batch_tables(tables, batches), inbox.in_own_week, scope=BATCH_KEYS
    )


def compute_utilization_trend(name_summaries: DataFrame) -> DataFrame:
    """Compute each batch's current and previous-week utilization from ``aggregate_by_name``.

    Utilization is calling hours as a percentage of paid hours, over the rows that have both.
    """
    hour_cols = ("calling_hours", "paid_hours")
    return (
        name_summaries.groupBy(*BATCH_KEYS)
        .agg(
            total("report_rows").alias("report_rows"),
            total("matched_paid_hours.value_count").alias("matched_rows"),
            *(total(f"matched_{name}.total").alias(name) for name in hour_cols),
        )
        .withColumn("utilization_pct", percentage(*hour_cols))
        .withColumn(
            "previous_utilization_pct", previous_week_value("utilization_pct", "site")
        )
    )


def export_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's weekly batch has all five exports and the required columns."""
    batches = validate_batches(Tables.in_folder(spark, data_dir).export_files)
    return batches.drop("file_ids", "largest_file")


def site_utilization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of paid time spent calling, per site and week."""
    tables = Tables.in_folder(spark, data_dir)
    batches = materialize(validate_batches(tables.export_files))
    join_inputs = build_scorecard_sides(
        load_batch_tables(tables, batches), inbox.in_own_week, scope=BATCH_KEYS
    )
    return compute_utilization_trend(aggregate_by_name(*join_inputs, BATCH_KEYS))
