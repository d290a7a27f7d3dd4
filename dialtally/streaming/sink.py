"""Write a stream to a ``TableStore`` with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialtally.incremental.deliveries import MergeFunction
from dialtally.sources.files import join_path
from dialtally.sources.scratch import cached, resolve_output_path
from dialtally.sources.store import StoredTable, TableStore


def start_merging(
    stream: DataFrame, merge_fn: MergeFunction, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of new or updated rows into the store in ``folder``.

    The batch ID is committed together with its changes, so a batch that Spark replays after a
    restart is skipped. With a trigger ``interval`` such as ``"1 minute"`` the query keeps running;
    without one it stops after processing all available data. Restarting with the same folder
    resumes from the checkpoint.
    """
    spark = stream.sparkSession
    store = TableStore(spark, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied("stream", batch_id):
            # A streaming aggregation commits its state only if all of its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df), store.transaction("stream", batch_id):
            merge_fn(store, batch_df)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(**trigger)
        .start()
    )


def start_upserting(
    updates: DataFrame, table: StoredTable, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into a stored table."""
    return start_merging(
        updates, lambda store, batch_df: store.upsert(table, batch_df), folder, interval
    )


def run_to_completion(
    spark: SparkSession,
    start_query: Callable[[str], StreamingQuery],
    table: StoredTable,
    output_dir: str | None,
) -> DataFrame:
    """Start a query in the table's output folder, await termination and return the table."""
    folder = resolve_output_path(spark, output_dir, f"live_{table.name}")
    query = start_query(folder)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return TableStore(spark, folder).read(table)
