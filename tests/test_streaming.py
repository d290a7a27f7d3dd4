"""Tests that streaming results are independent of arrival order, batching and restarts."""

from datetime import datetime

import pytest
from dialtally.definitions import get_sql_definition
from dialtally.sources.store import TableStore
from dialtally.sources.tables import stream_table
from dialtally.streaming import counts, sessions
from tests.building import append_parquet_file, make_df, split_table_randomly
from tests.comparing import assert_matches_sql, assert_same_rows

STREAMED_TABLES = {
    "stream_daily_sets": ["call_log"],
    "stream_sliding_set_rate": ["call_log"],
    "stream_weekly_sets_per_hour": ["call_log", "agent_states"],
    "stream_call_dedup": ["call_log"],
    "stream_calling_hours": ["agent_states"],
    "stream_weekly_leaderboard": ["call_log"],
    "stream_call_sessions": ["call_log"],
    "stream_batch_readiness": ["export_files"],
}


def simulate_crash_before_checkpoint_commit(output_dir):
    """Delete checkpoint commit files to simulate a crash just after the store commits."""
    commit_files = list(output_dir.glob("*/checkpoint/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_running_query_picks_up_new_files(spark, awkward_dir, tmp_path):
    first_batch, second_batch = split_table_randomly(awkward_dir, "call_log", 2)
    append_parquet_file(tmp_path, "call_log", first_batch)
    output_dir = str(tmp_path / "wallboard")
    call_stream = stream_table(spark, str(tmp_path), "call_log")
    query = counts.start_sliding_set_rate(
        call_stream, output_dir, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_parquet_file(tmp_path, "call_log", second_batch)
        # Wait twice: the first call may return on a directory listing started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    rates_df = TableStore(spark, output_dir).read(counts.SLIDING_SET_RATE)
    assert_matches_sql(
        rates_df, get_sql_definition("stream_sliding_set_rate"), awkward_dir
    )


def test_late_call_merges_stored_sessions_across_week_boundary(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def process_batch(*timestamps):
        rows = [("owl", call_ts, True) for call_ts in timestamps]
        with store.transaction():
            credited_calls_df = make_df(
                spark, "agent string, call_ts timestamp_ntz, is_set boolean", rows
            )
            sessions.merge_sessions(store, credited_calls_df)
        return store.read(sessions.SESSIONS).select(
            "session_start", "session_end", "calls"
        )

    sunday = datetime(2024, 3, 17, 23, 20)
    monday = datetime(2024, 3, 18, 0, 20)
    after_gap = datetime(2024, 3, 18, 0, 50, 1)
    assert_same_rows(
        process_batch(sunday, monday), [(sunday, sunday, 1), (monday, monday, 1)]
    )
    assert_same_rows(
        process_batch(datetime(2024, 3, 17, 23, 50), sunday), [(sunday, monday, 4)]
    )
    assert_same_rows(
        process_batch(monday, after_gap),
        [(sunday, monday, 5), (after_gap, after_gap, 1)],
    )
