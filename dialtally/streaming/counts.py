"""Streaming counts over all rows, including duplicates, edits and arbitrarily late data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from dialtally.domain import calls, dialer
from dialtally.functions.numbers import ratio
from dialtally.functions.times import week_start
from dialtally.incremental.call_tables import LOGGED_DAY_PARTITION, DAILY_SETS
from dialtally.operators.aggregates import union_by_name, sum_per_key, sum_columns
from dialtally.plans.activity import sets_per_hour
from dialtally.sources.scratch import cached
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import SCHEMAS, read_table, stream_table
from dialtally.streaming.sink import run_to_completion, start_merging, start_upserting

UNREADABLE_CALLS = StoredTable(
    "unreadable_calls", SCHEMAS["call_log"], partition=LOGGED_DAY_PARTITION
)
SLIDING_SET_RATE = StoredTable(
    "sliding_set_rate",
    "window_start timestamp_ntz, calls bigint, sets bigint, set_rate double",
    keys=("window_start",),
    partition="year(CAST(window_start AS date))",
)
WEEKLY_RATES = StoredTable(
    "weekly_sets_per_hour",
    "agent string, week_start date, sets bigint, calling_seconds bigint, sets_per_hour double",
    keys=("agent", "week_start"),
    partition="unix_date(week_start)",
)


def start_daily_sets(
    call_stream: DataFrame,
    login_aliases: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``DAILY_SETS`` per agent and call date.

    Calls with unparseable timestamps are quarantined in ``UNREADABLE_CALLS``. The call log is read
    once, and both tables are updated in one commit. Each micro-batch's counts are added to the
    stored totals for the affected days, so the query itself is stateless.
    """
    is_unparseable = col("call_time").isNotNull() & col("call_ts").isNull()
    skipped_record = when(is_unparseable, struct(*UNREADABLE_CALLS.types)).alias(
        "skipped"
    )
    projected_calls = calls.typed_calls(call_stream).select(
        "login", "call_day", "is_set", skipped_record
    )
    sum_counts = partial(sum_per_key, keys=DAILY_SETS.keys, names=["calls", "sets"])

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.append(
            UNREADABLE_CALLS, batch_df.where("skipped IS NOT NULL").select("skipped.*")
        )
        valid_calls = batch_df.dropna(subset=["login", "call_day"])
        with cached(
            calls.count_calls_by_login(valid_calls, login_aliases, ["call_day"])
        ) as counts:
            store.merge(DAILY_SETS, counts, sum_counts)

    return start_merging(projected_calls, merge_batch, folder, interval)


def start_sliding_set_rate(
    call_stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the center-wide ``SLIDING_SET_RATE`` over 1-hour windows with a 15-minute slide."""
    rates = (
        calls.typed_calls(call_stream)
        .groupBy(window("call_ts", "60 minutes", "15 minutes"))
        .agg(*calls.call_count_aggregates())
        .withColumns(
            {"window_start": col("window.start"), "set_rate": ratio("sets", "calls")}
        )
    )
    return start_upserting(rates, SLIDING_SET_RATE, folder, interval)


def start_weekly_rates(
    call_stream: DataFrame,
    state_stream: DataFrame,
    login_aliases: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``WEEKLY_RATES`` for each agent and week with both a set and a daily dialer record.

    The streams are unioned and aggregated instead of using a stream-stream join. This keeps one
    state row per agent and week, whereas a join would buffer every row, and it lets either stream
    run ahead of the other.
    """
    set_calls = calls.with_agent(
        calls.get_attributed_calls(call_stream).where("is_set"), login_aliases
    )
    account_days = dialer.with_calling_seconds(
        dialer.get_valid_account_days(state_stream)
    )
    combined_stream = union_by_name(
        set_calls.select("agent", col("call_day").alias("day"), lit(1).alias("sets")),
        account_days.select(
            dialer.account_agent(), col("work_day").alias("day"), "calling_seconds"
        ),
    )
    rates = (
        combined_stream.groupBy("agent", week_start(col("day")).alias("week_start"))
        .agg(
            *sum_columns("sets", "calling_seconds"),
            count("calling_seconds").alias("state_rows")
        )
        .where("sets > 0 AND state_rows > 0")
        .select("*", sets_per_hour())
    )
    return start_upserting(rates, WEEKLY_RATES, folder, interval)


def stream_daily_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily counts from the call log, quarantining calls with unparseable timestamps."""
    call_stream = stream_table(spark, data_dir, "call_log")
    start_query = partial(
        start_daily_sets, call_stream, read_table(spark, data_dir, "login_aliases")
    )
    return run_to_completion(spark, start_query, DAILY_SETS, output_dir)


def stream_sliding_set_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the wallboard's hourly set rate from all available call log data."""
    start_query = partial(
        start_sliding_set_rate, stream_table(spark, data_dir, "call_log")
    )
    return run_to_completion(spark, start_query, SLIDING_SET_RATE, output_dir)


def stream_weekly_sets_per_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly sets per calling hour from all available call log and dialer data."""
    start_query = partial(
        start_weekly_rates,
        stream_table(spark, data_dir, "call_log"),
        stream_table(spark, data_dir, "agent_states"),
        read_table(spark, data_dir, "login_aliases"),
    )
    return run_to_completion(spark, start_query, WEEKLY_RATES, output_dir)
