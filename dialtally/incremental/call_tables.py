"""Incremental tables that track new, edited and resent calls in the leads sheet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from dialtally.domain import calls
from dialtally.incremental.deliveries import merge_new_files, find_upserts
from dialtally.operators.aggregates import union_by_name, sum_per_key
from dialtally.operators.sizing import fits_one_task
from dialtally.sources.scratch import cached
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import SCHEMAS, read_table

# New calls are appended to their daily partition. Only partitions with an edited call are rewritten.
LOGGED_DAY_PARTITION = "unix_date(CAST(logged_at AS date))"
ID_RANGES = 32

CURRENT_CALLS = StoredTable(
    "current_calls", SCHEMAS["call_log"], ("call_id",), LOGGED_DAY_PARTITION
)
CALL_CREDITS = StoredTable(
    "call_credits",
    "call_id bigint, logged_at timestamp_ntz, agent string, call_day date, is_set boolean",
    keys=("call_id",),
    partition=LOGGED_DAY_PARTITION,
)
DAILY_SETS = StoredTable(
    "daily_sets",
    "agent string, call_day date, calls bigint, sets bigint",
    keys=("agent", "call_day"),
    partition="unix_date(call_day)",
)


def prune_by_id_range(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Prune stored calls whose IDs fall outside the ID ranges of the incoming batch.

    IDs are assigned and stored in arrival order, so the scan skips most of the table. Multiple
    ranges are used so that editing one old call does not force a scan of all later calls.
    """
    if fits_one_task(stored):
        return stored
    id_bounds = F.min("call_id"), F.max("call_id")
    min_id, max_id = delivery.agg(*id_bounds).first()
    if min_id is None:
        return stored.limit(0)
    id_bucket = expr(f"call_id DIV {(max_id - min_id) // ID_RANGES + 1}")
    ranges = delivery.groupBy(id_bucket).agg(*id_bounds).collect()
    return stored.where(
        " OR ".join(f"call_id BETWEEN {low} AND {high}" for _, low, high in ranges)
    )


def _find_newer_versions(
    stored: DataFrame, incoming: DataFrame, delivery: DataFrame
) -> DataFrame:
    return find_upserts(
        incoming, prune_by_id_range(stored, delivery), ["call_id"], ["logged_at"]
    )


def _get_replaced_rows(upserts: DataFrame) -> DataFrame:
    return upserts.where(col("replaced").isNotNull()).select("replaced.*")


def merge_calls(store: TableStore, delivery: DataFrame) -> None:
    """Upsert new calls and newer versions of existing calls into ``CURRENT_CALLS``."""
    stored_versions = store.read(CURRENT_CALLS).select("call_id", "logged_at")
    with cached(_find_newer_versions(stored_versions, delivery, delivery)) as upserts:
        store.upsert(CURRENT_CALLS, upserts, replacing=_get_replaced_rows(upserts))


def merge_daily_sets(
    store: TableStore, delivery: DataFrame, login_aliases: DataFrame
) -> list[int]:
    """Update ``DAILY_SETS`` and return the changed partitions as days since the Unix epoch.

    ``CALL_CREDITS`` records the agent credited with each call, so an edit retracts the original
    credit even if the aliases have since changed. Unchanged partitions are not rewritten.
    """
    credited_calls = calls.with_agent(
        calls.typed_calls(delivery), login_aliases, delivery
    )
    incoming = credited_calls.select(*CALL_CREDITS.types)

    def sum_daily_counts(df: DataFrame) -> DataFrame:
        totals = sum_per_key(df, DAILY_SETS.keys, ["calls", "sets"])
        return totals.where("calls != 0 OR sets != 0")

    with cached(
        _find_newer_versions(store.read(CALL_CREDITS), incoming, delivery)
    ) as upserts:
        store.upsert(CALL_CREDITS, upserts, replacing=_get_replaced_rows(upserts))
        call_deltas = union_by_name(
            upserts.drop("replaced").withColumn("calls", lit(1)),
            _get_replaced_rows(upserts).withColumn("calls", lit(-1)),
        ).withColumn("sets", when(col("is_set"), col("calls")))
        with cached(sum_daily_counts(call_deltas)) as daily_deltas:
            return store.merge(DAILY_SETS, daily_deltas, sum_daily_counts)


def call_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a table of each call's latest version from the call log history."""
    store = merge_new_files(
        spark, data_dir, "call_log", merge_calls, output_dir, "current_calls"
    )
    return store.read(CURRENT_CALLS)


def daily_sets_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build daily call and set counts from the call log history, using each call's latest version."""
    merge_fn = partial(
        merge_daily_sets, login_aliases=read_table(spark, data_dir, "login_aliases")
    )
    store = merge_new_files(
        spark, data_dir, "call_log", merge_fn, output_dir, "daily_sets"
    )
    return store.read(DAILY_SETS)
