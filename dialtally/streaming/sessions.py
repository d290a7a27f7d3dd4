"""Sessionize each agent's calls, starting a new session after a gap of more than 30 minutes.

Spark's session windows emit a session only once the watermark has closed it, and drop late calls.
Here open sessions must be visible and a late call may merge two existing sessions, so the stored
sessions serve as the state and each micro-batch is merged into them.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    unix_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dialtally.domain import calls
from dialtally.functions.times import week_start
from dialtally.operators.aggregates import union_by_name, sum_columns
from dialtally.operators.ordered import preceding_rows_window, cumulative_window
from dialtally.sources.scratch import cached
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import read_table, stream_table
from dialtally.streaming.sink import run_to_completion, start_merging

SESSION_GAP = timedelta(minutes=30)

# Sessions are partitioned by their week's Monday. The few that span weeks go to partition 0,
# which cannot collide with a weekly partition because epoch day 0 is a Thursday.
_CROSS_WEEK_PARTITION = 0
_WEEK_START_SQL = "unix_date(trunc(CAST({} AS date), 'week'))".format
SESSIONS = StoredTable(
    "call_sessions",
    "agent string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "calls bigint, sets bigint",
    keys=("agent", "session_start"),
    partition=(
        f"if({_WEEK_START_SQL('session_start')} = {_WEEK_START_SQL('session_end')}, "
        f"{_WEEK_START_SQL('session_end')}, {_CROSS_WEEK_PARTITION})"
    ),
)


def _session_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]


def aggregate_call_spans(agent_calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls per agent and 30-minute tumbling window into the ``SESSIONS`` schema.

    Calls in the same window always share a session. This limits skew: even a shared login with a
    third of all calls is reduced to 48 rows per day before any sort.
    """
    time_window = window("call_ts", f"{SESSION_GAP.total_seconds():.0f} seconds")
    aggregates = [
        *_session_bounds("call_ts", "call_ts"),
        *calls.call_count_aggregates(),
    ]
    return agent_calls.groupBy("agent", time_window).agg(*aggregates).drop("window")


def with_session_no(spans: DataFrame) -> DataFrame:
    """Add a per-agent ``session_no``, shared by spans that overlap or lie within ``SESSION_GAP``."""
    order_cols = ["session_start", "session_end"]
    session_expiry = (
        F.max("session_end").over(preceding_rows_window(["agent"], order_cols))
        + SESSION_GAP
    )
    flagged_spans = spans.withColumn(
        "opens", coalesce(col("session_start") > session_expiry, lit(True))
    )
    running_window = cumulative_window(["agent"], [*order_cols, desc("opens")])
    return flagged_spans.withColumn(
        "session_no", count_if("opens").over(running_window)
    ).drop("opens")


def _get_affected_weeks(agent_calls: DataFrame) -> list[int]:
    gap_bounds = array(col("call_ts") - SESSION_GAP, col("call_ts") + SESSION_GAP)
    days = agent_calls.select(explode(gap_bounds.cast("array<date>")).alias("day"))
    weeks = days.select(unix_date(week_start(col("day")))).distinct()
    return [week for (week,) in weeks.collect()]


def merge_sessions(store: TableStore, agent_calls: DataFrame) -> None:
    """Upsert calls into ``SESSIONS``, replacing the stored sessions that they extend or merge."""
    agents = agent_calls.select("agent").distinct()
    stored_sessions = store.read(
        SESSIONS, [_CROSS_WEEK_PARTITION, *_get_affected_weeks(agent_calls)]
    )
    spans = union_by_name(
        aggregate_call_spans(agent_calls).withColumn("is_new", lit(True)),
        stored_sessions.join(agents, "agent", "left_semi").withColumn(
            "is_new", lit(False)
        ),
    )
    is_changed = bool_or("is_new").over(Window.partitionBy("agent", "session_no"))
    affected_spans = (
        with_session_no(spans).withColumn("is_changed", is_changed).where("is_changed")
    )
    with cached(affected_spans):
        sessions = affected_spans.groupBy("agent", "session_no").agg(
            *_session_bounds("session_start", "session_end"),
            *sum_columns("calls", "sets"),
        )
        store.upsert(SESSIONS, sessions, replacing=affected_spans.where(~col("is_new")))


def start_sessions(
    call_stream: DataFrame,
    login_aliases: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``SESSIONS`` from all rows with a caller and valid timestamp."""

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        merge_sessions(store, calls.with_agent(batch_df, login_aliases))

    attributed_calls = calls.get_attributed_calls(call_stream).select(
        "login", "call_ts", "is_set"
    )
    return start_merging(attributed_calls, merge_batch, folder, interval)


def stream_call_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update call sessions from all available call log data."""
    start_query = partial(
        start_sessions,
        stream_table(spark, data_dir, "call_log"),
        read_table(spark, data_dir, "login_aliases"),
    )
    return run_to_completion(spark, start_query, SESSIONS, output_dir)
