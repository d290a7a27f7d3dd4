"""Streaming tables that deduplicate rows and upsert corrections."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from dialtally.domain import calls, dialer
from dialtally.functions.times import week_start
from dialtally.incremental.call_tables import (
    LOGGED_DAY_PARTITION,
    DAILY_SETS,
    prune_by_id_range,
    merge_daily_sets,
)
from dialtally.incremental.deliveries import find_upserts
from dialtally.incremental.dialer_tables import (
    ACCOUNT_DAY_KEYS,
    ACCOUNT_BUCKET_PARTITION,
    WORK_DAY_PARTITION,
)
from dialtally.operators.aggregates import sum_columns
from dialtally.period import to_epoch_day
from dialtally.sources.scratch import cached
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import read_table, stream_table
from dialtally.streaming.sink import run_to_completion, start_merging

CALL_VERSIONS = StoredTable(
    "call_versions",
    "call_id bigint, logged_at timestamp_ntz, call_ts timestamp_ntz, caller string, is_set boolean",
    keys=("call_id", "logged_at"),
    partition=LOGGED_DAY_PARTITION,
)
CALLING_DAYS = StoredTable(
    "calling_days",
    "email string, work_day date, calling_seconds bigint, exported_at timestamp_ntz",
    keys=ACCOUNT_DAY_KEYS,
    partition=WORK_DAY_PARTITION,
)
CALLING_TIME = StoredTable(
    "calling_time",
    "email string, work_days bigint, last_day date, calling_seconds bigint",
    keys=("email",),
    partition=ACCOUNT_BUCKET_PARTITION,
)
WEEKLY_LEADERBOARD = StoredTable(
    "weekly_leaderboard",
    "week_start date, place int, agent string, sets bigint",
    keys=("week_start", "place"),
    partition="unix_date(week_start)",
)

_REFERENCE_MONDAY = to_epoch_day(date(1970, 1, 5))


def merge_call_versions(store: TableStore, versions: DataFrame) -> None:
    """Deduplicate call versions and append those not already in ``CALL_VERSIONS``.

    A duplicate has the same ``logged_at`` as its original, so only that day's partition needs to
    be checked, however late it arrives.
    """
    keys = list(CALL_VERSIONS.keys)
    existing_df = prune_by_id_range(
        store.read(CALL_VERSIONS, CALL_VERSIONS.partitions_of(versions)), versions
    )
    store.append(
        CALL_VERSIONS, versions.distinct().join(existing_df, keys, "left_anti")
    )


def start_call_versions(
    call_stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``CALL_VERSIONS``, a typed, deduplicated call version log."""
    typed_df = calls.typed_calls(call_stream).withColumn("caller", col("login"))
    return start_merging(
        typed_df.select(*CALL_VERSIONS.types), merge_call_versions, folder, interval
    )


def merge_calling_time(store: TableStore, days: DataFrame) -> None:
    """Upsert new and corrected days, then apply their deltas to affected account totals only."""
    existing_days_df = store.read(CALLING_DAYS, CALLING_DAYS.partitions_of(days))

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        last_day = F.max("last_day").alias("last_day")
        return df.groupBy("email").agg(
            last_day, *sum_columns("work_days", "calling_seconds")
        )

    with cached(
        find_upserts(days, existing_days_df, ACCOUNT_DAY_KEYS, ["exported_at"])
    ) as upserts_df:
        store.upsert(CALLING_DAYS, upserts_df)
        previous_seconds = zeroifnull("replaced.calling_seconds")
        delta_cols = {
            "work_days": col("replaced").isNull().cast("bigint"),
            "last_day": col("work_day"),
            "calling_seconds": col("calling_seconds") - previous_seconds,
        }
        deltas_df = upserts_df.withColumns(delta_cols).select(*CALLING_TIME.types)
        deltas_df = deltas_df.where("work_days != 0 OR calling_seconds != 0")
        totals_df = store.read(CALLING_TIME, CALLING_TIME.partitions_of(deltas_df))
        updated_df = aggregate_by_account(
            totals_df.join(deltas_df, "email", "left_semi").unionByName(deltas_df)
        )
        store.upsert(CALLING_TIME, updated_df, replacing=deltas_df)


def start_calling_time(
    state_stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``CALLING_TIME``: work days and calling seconds per account.

    Totals use the latest export for each account and day.
    """
    days_df = dialer.with_calling_seconds(dialer.get_valid_account_days(state_stream))
    return start_merging(
        days_df.select(*CALLING_DAYS.types), merge_calling_time, folder, interval
    )


def merge_leaderboard(
    store: TableStore, delivery: DataFrame, login_aliases: DataFrame, places: int = 10
) -> None:
    """Update daily set counts from the latest call versions and re-rank the affected weeks."""
    changed_days = merge_daily_sets(store, delivery, login_aliases)
    week_starts = {day - (day - _REFERENCE_MONDAY) % 7 for day in changed_days}
    if not week_starts:
        return
    # Spark also applies the rank limit before the shuffle, so a week does not become a hot key.
    rank_window = Window.partitionBy("week_start").orderBy(desc("sets"), "agent")
    leaderboard_df = (
        store.read(
            DAILY_SETS,
            [monday + offset for monday in week_starts for offset in range(7)],
        )
        .where(col("sets") > 0)
        .groupBy(week_start(col("call_day")).alias("week_start"), "agent")
        .agg(*sum_columns("sets"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
    )
    store.rewrite(WEEKLY_LEADERBOARD, week_starts, leaderboard_df)


def start_leaderboard(
    call_stream: DataFrame,
    login_aliases: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``WEEKLY_LEADERBOARD``.

    A correction can retract a set or reassign it to another agent.
    """
    versions_df = call_stream.select(
        "call_id", "logged_at", "call_time", "caller", "bonus"
    )
    merge_fn = partial(merge_leaderboard, login_aliases=login_aliases)
    return start_merging(versions_df, merge_fn, folder, interval)


def stream_call_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available call log files and return the deduplicated call versions."""
    start_query = partial(
        start_call_versions, stream_table(spark, data_dir, "call_log")
    )
    return run_to_completion(spark, start_query, CALL_VERSIONS, output_dir)


def stream_calling_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available dialer exports and corrections and return calling time per account."""
    start_query = partial(
        start_calling_time, stream_table(spark, data_dir, "agent_states")
    )
    return run_to_completion(spark, start_query, CALLING_TIME, output_dir)


def stream_weekly_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available call log files and return each week's top ten agents by set count."""
    start_query = partial(
        start_leaderboard,
        stream_table(spark, data_dir, "call_log"),
        read_table(spark, data_dir, "login_aliases"),
    )
    return run_to_completion(spark, start_query, WEEKLY_LEADERBOARD, output_dir)
