"""Monitor the inbox for complete batches and for resent files that require a rerun."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from dialtally.domain import inbox
from dialtally.domain.inbox import BATCH_KEYS
from dialtally.operators.joins import lookup_join
from dialtally.sources.exports import KINDS
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import stream_table
from dialtally.streaming.sink import run_to_completion, start_merging

ARRIVALS = StoredTable(
    "arrivals", inbox.FILE_METADATA_SCHEMA, partition="unix_date(week_start)"
)
BATCH_READINESS = StoredTable(
    "batch_readiness",
    "site string, week_start date, file_count bigint, kinds_received bigint, "
    "ready_at timestamp_ntz, files_after_ready bigint",
    keys=BATCH_KEYS,
    partition="unix_date(week_start)",
)


def compute_readiness(arrivals: DataFrame) -> DataFrame:
    """Compute when each batch first had all five export kinds and how many files arrived later."""
    is_complete = count("*") == len(KINDS)
    batch_status = (
        arrivals.groupBy(*inbox.EXPORT_KEYS)
        .agg(F.min("received_at").alias("first_at"))
        .groupBy(*BATCH_KEYS)
        .agg(
            count("*").alias("kinds_received"),
            when(is_complete, F.max("first_at")).alias("ready_at"),
        )
    )
    return (
        lookup_join(arrivals, batch_status, BATCH_KEYS)
        .groupBy(*batch_status.columns)
        .agg(
            count("*").alias("file_count"),
            count_if(col("received_at") > col("ready_at")).alias("files_after_ready"),
        )
    )


def merge_arrivals(store: TableStore, arrivals: DataFrame) -> None:
    """Append arrivals and recompute the affected weeks, as late data can change ``ready_at``."""
    affected_weeks = ARRIVALS.partitions_of(arrivals)
    store.append(ARRIVALS, arrivals)
    store.rewrite(
        BATCH_READINESS,
        affected_weeks,
        compute_readiness(store.read(ARRIVALS, affected_weeks)),
    )


def start_readiness(
    file_stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``BATCH_READINESS``. File contents are not inspected."""
    arrivals = inbox.select_file_metadata(inbox.filter_by_kind(file_stream, KINDS))
    return start_merging(arrivals, merge_arrivals, folder, interval)


def stream_batch_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each batch's readiness status from all available inbox files."""
    start_query = partial(
        start_readiness, stream_table(spark, data_dir, "export_files")
    )
    return run_to_completion(spark, start_query, BATCH_READINESS, output_dir)
