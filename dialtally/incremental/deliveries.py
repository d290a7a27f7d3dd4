"""Shared helpers for incremental jobs: merging unprocessed files and detecting new or updated rows."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from dialtally.operators.aggregates import get_latest_rows
from dialtally.sources.scratch import materialize, resolve_output_path
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import read_files, list_table_files

MergeFunction = Callable[[TableStore, DataFrame], object]

REPLAY_BATCHES = 3
# The arrival timestamp column of each raw table.
ARRIVAL_COLUMN = {
    "call_log": "logged_at",
    "agent_states": "exported_at",
    "export_files": "received_at",
}
MERGED_FILES = StoredTable(
    "merged_files",
    "path string, length bigint, modified bigint",
    keys=("path", "length", "modified"),
    partition="unix_date(CAST(timestamp_millis(modified) AS date)) DIV 30",
)


def replay_history(
    store: TableStore,
    history: DataFrame,
    arrival_col: str,
    merge_fn: MergeFunction,
    deliveries: int = REPLAY_BATCHES,
) -> None:
    """Merge history into a store in ``deliveries`` equal arrival-time intervals, one commit each.

    A rerun on the same history resumes after the last committed batch.
    """
    if deliveries < 1:
        raise ValueError("A history needs at least one delivery")
    min_ts, max_ts, row_count = history.agg(
        F.min(arrival_col), F.max(arrival_col), count("*")
    ).first()
    if not row_count:
        return
    source_id = f"{row_count} rows from {min_ts} to {max_ts} in {deliveries} deliveries"
    span = max_ts - min_ts + timedelta(microseconds=1)
    bounds = [
        lit((min_ts + span * batch_id / deliveries).isoformat()).cast("timestamp_ntz")
        for batch_id in range(deliveries + 1)
    ]
    for batch_id in range(deliveries):
        if not store.has_applied(source_id, batch_id):
            in_batch = (col(arrival_col) >= bounds[batch_id]) & (
                col(arrival_col) < bounds[batch_id + 1]
            )
            with store.transaction(source_id, batch_id):
                merge_fn(store, history.where(in_batch))


def merge_new_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    merge_fn: MergeFunction,
    output_dir: str | None,
    store_name: str,
) -> TableStore:
    """Merge a raw table's unprocessed files into the store ``store_name`` and return the store.

    The first run backfills with ``replay_history``. Later runs read only new and modified files,
    merging them as one batch and recording them in ``MERGED_FILES`` in the same transaction.
    """
    store = TableStore(spark, resolve_output_path(spark, output_dir, store_name))
    is_first_run = not store.folders(MERGED_FILES)
    source_files = list_table_files(spark, data_dir, table)
    new_files = materialize(
        source_files.join(
            store.read(MERGED_FILES), list(MERGED_FILES.keys), "left_anti"
        )
    )
    # Safe to collect: Spark's own file index for the table holds at least this many paths.
    if paths := [path for (path,) in new_files.select("path").collect()]:
        incoming = read_files(spark, table, paths)
        if is_first_run:
            replay_history(store, incoming, ARRIVAL_COLUMN[table], merge_fn)
        with store.transaction():
            if not is_first_run:
                merge_fn(store, incoming)
            store.append(MERGED_FILES, new_files)
    return store


def find_upserts(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key if the key is new or the stored row is older.

    The stored row is included as the ``replaced`` struct so that its contribution can be retracted.
    """
    existing = stored.select(*keys, struct(*stored.columns).alias("replaced"))
    is_newer = struct(*version_cols) > struct(
        *(f"replaced.{name}" for name in version_cols)
    )
    return (
        get_latest_rows(incoming, keys, version_cols)
        .join(existing, list(keys), "left")
        .where(col("replaced").isNull() | is_newer)
    )
