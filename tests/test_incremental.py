"""Verify that incremental loads are idempotent, resumable and independent of batching and order."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from dialtally.definitions import get_sql_definition
from dialtally.incremental import call_tables, dialer_tables, file_loads, site_backfill
from dialtally.incremental.deliveries import replay_history
from dialtally.sources.store import TableStore
from dialtally.sources.tables import SCHEMAS, Tables, read_table
from dialtally.streaming.corrections import (
    CALLING_DAYS,
    CALLING_TIME,
    merge_calling_time,
)
from tests.awkward_rows import BATCH
from tests.building import append_parquet_file, make_df, split_table_randomly
from tests.comparing import assert_matches_sql, assert_same_rows, run_query


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver_at_random(spark, store, awkward_dir, tmp_path):
    """Return a function that merges a raw table in two random batches, then replays the first."""

    def merge_batches(table, merge_fn):
        batches = split_table_randomly(awkward_dir, table, 2)
        first_path, second_path = (
            append_parquet_file(tmp_path, table, batch) for batch in batches
        )
        for path in (first_path, second_path, first_path):
            with store.transaction():
                merge_fn(store, spark.read.schema(SCHEMAS[table]).parquet(path))

    return merge_batches


def test_current_calls_match_sql_definition(store, deliver_at_random, awkward_dir):
    deliver_at_random("call_log", call_tables.merge_calls)
    current_df = store.read(call_tables.CURRENT_CALLS)
    assert_matches_sql(current_df, get_sql_definition("call_log_upsert"), awkward_dir)


def test_daily_sets_update_rewrites_only_affected_partitions(
    spark, store, deliver_at_random, awkward_dir
):
    aliases_df = read_table(spark, awkward_dir, "login_aliases")
    merge_fn = partial(call_tables.merge_daily_sets, login_aliases=aliases_df)
    table = call_tables.DAILY_SETS
    deliver_at_random("call_log", merge_fn)
    assert_matches_sql(
        store.read(table), get_sql_definition("daily_sets_incremental"), awkward_dir
    )

    dirs_before = set(store.folders(table))
    updated_call = (
        10,
        "3/7/2024 9:00",
        "idle",
        "$0.00",
        None,
        None,
        None,
        datetime(2024, 4, 1),
    )
    with store.transaction():
        merge_fn(store, make_df(spark, SCHEMAS["call_log"], [updated_call]))
    assert_same_rows(
        store.read(table).where("agent = 'idle'"), [("idle", date(2024, 3, 7), 1, 0)]
    )
    assert len(dirs_before - set(store.folders(table))) == 2


def test_upserts_current_days_and_quarantines_invalid_rows(
    store, deliver_at_random, awkward_dir
):
    deliver_at_random("agent_states", dialer_tables.merge_days)
    current_df = store.read(dialer_tables.CURRENT_DAYS)
    assert_matches_sql(
        current_df, get_sql_definition("agent_states_upsert"), awkward_dir
    )
    rejected_df = store.read(dialer_tables.REJECTED_DAYS).where("last_name = 'Gee'")
    invalid_days = [(day, "bad_day") for day in ("2024/3/7", "2024/02/30", None)]
    assert_same_rows(
        rejected_df.select("work_day", "reason"),
        [*invalid_days, ("2024/03/06", "no_agent")],
    )


def test_roster_history_handles_late_arriving_data(
    store, deliver_at_random, awkward_dir
):
    deliver_at_random("agent_states", dialer_tables.merge_roster)
    history_df = store.read(dialer_tables.ROSTER_HISTORY)
    assert_matches_sql(
        history_df, get_sql_definition("agent_roster_history"), awkward_dir
    )


def test_corrected_day_reverts_team_change(spark, store):
    def merge_export(exported_day, *assignments):
        rows = [
            (
                "a@x.test",
                team,
                "Ada",
                None,
                day,
                *[None] * 6,
                datetime(2024, 3, exported_day),
            )
            for day, team in assignments
        ]
        with store.transaction():
            dialer_tables.merge_roster(
                store, make_df(spark, SCHEMAS["agent_states"], rows)
            )
        return store.read(dialer_tables.ROSTER_HISTORY).select(
            "agent_group", "valid_to"
        )

    assert (
        merge_export(
            4, ("2024/03/01", None), ("2024/03/02", "B"), ("2024/03/03", None)
        ).count()
        == 3
    )
    assert_same_rows(merge_export(5, ("2024/03/02", None)), [(None, None)])


def test_loads_call_files_once_and_quarantines_invalid_records(
    store, deliver_at_random, awkward_dir
):
    load = file_loads.CALL_LOAD
    deliver_at_random("export_files", load.merge)
    loaded_df = store.read(load.table)
    rejected_df = store.read(load.quarantine)
    combined_df = loaded_df.union(rejected_df).drop("call_time", "week_start")
    assert_matches_sql(
        combined_df, get_sql_definition("load_call_exports"), awkward_dir
    )
    assert_same_rows(loaded_df.select("load_status").distinct(), [("ok",)])
    assert_same_rows(
        rejected_df.where("site = 'edge'")
        .select("load_status", "call_time")
        .distinct(),
        [("bad_header", "3/11/2024 9:00"), ("bad_time", "junk"), ("no_time", None)],
    )


def test_resent_file_overwrites_batch_even_when_empty(spark, store):
    load = file_loads.OUTCOME_LOAD

    def merge_file(file_id, received_day, text):
        row = (
            file_id,
            "a",
            date(2024, 3, 4),
            "dials",
            datetime(2024, 3, received_day),
            text,
        )
        with store.transaction():
            load.merge(store, make_df(spark, SCHEMAS["export_files"], [row]))
        tables = (load.table, load.quarantine)
        return [[row.cell for row in store.read(table).collect()] for table in tables]

    header = "A / CALLS count,B / CALLS count\n"
    assert merge_file(5, 12, header + "7,n/a") == [["7"], ["n/a"]]
    assert merge_file(2**40, 11, header + "1,2") == [["7"], ["n/a"]]
    assert merge_file(2**50, 13, "") == [[], []]


def test_replay_resumes_after_last_commit(spark, store, awkward_dir):
    history_df = read_table(spark, awkward_dir, "call_log")
    batch_sizes = []

    def fail_on_third_merge(_, batch_df):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 3:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        replay_history(
            store, history_df, "logged_at", fail_on_third_merge, deliveries=4
        )
    replay_history(
        TableStore(spark, store.folder),
        history_df,
        "logged_at",
        fail_on_third_merge,
        deliveries=4,
    )
    first, second, interrupted, third, fourth = batch_sizes
    assert (
        interrupted == third and first + second + third + fourth == history_df.count()
    )


NEW_ROW_BY_TABLE = {
    "call_log": (
        -7,
        "3/7/2024 9:00",
        "new",
        "$5.00",
        None,
        None,
        None,
        datetime(2024, 3, 7, 10),
    ),
    "agent_states": (
        "new@x.test",
        "A",
        "Ada",
        "Lark",
        "2024/03/07",
        *[None] * 6,
        datetime(2024, 3, 8),
    ),
}


@pytest.mark.parametrize(
    ("job", "source", "name", "table"),
    [
        (
            call_tables.call_log_upsert,
            "call_log",
            "current_calls",
            call_tables.CURRENT_CALLS,
        ),
        (
            call_tables.daily_sets_incremental,
            "call_log",
            "daily_sets",
            call_tables.DAILY_SETS,
        ),
        (
            dialer_tables.agent_states_upsert,
            "agent_states",
            "current_days",
            dialer_tables.CURRENT_DAYS,
        ),
        (
            dialer_tables.agent_roster_history,
            "agent_states",
            "roster",
            dialer_tables.ROSTER_HISTORY,
        ),
    ],
)
def test_rerun_merges_only_new_files(
    spark, awkward_dir, tmp_path, job, source, name, table
):
    def run_job():
        row_count = job(spark, str(tmp_path / "in put"), str(tmp_path)).count()
        return row_count, set(TableStore(spark, str(tmp_path / name)).folders(table))

    append_parquet_file(
        tmp_path / "in put",
        "login_aliases",
        *split_table_randomly(awkward_dir, "login_aliases", 1),
    )
    history_path = Path(
        append_parquet_file(
            tmp_path / "in put", source, *split_table_randomly(awkward_dir, source, 1)
        )
    )
    count_before, dirs_before = run_job()
    # Corrupt the file but preserve its size and mtime, to verify that it is not read again.
    original_stat = history_path.stat()
    history_path.write_bytes(bytes(original_stat.st_size))
    os.utime(history_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_job() == (count_before, dirs_before)
    append_parquet_file(
        tmp_path / "in put",
        source,
        make_df(spark, SCHEMAS[source], [NEW_ROW_BY_TABLE[source]]).toArrow(),
    )
    count_after, dirs_after = run_job()
    assert count_after == count_before + 1
    assert (
        len(dirs_before - dirs_after)
        <= len(dirs_after - dirs_before)
        == 1
        < len(dirs_before)
    )


def test_id_range_pruning_skips_calls_between_old_and_recent_updates(
    spark, cluster_like
):
    stored_df = spark.range(100_000).toDF("call_id")
    batch_df = make_df(
        spark, "call_id bigint", [(5,), (99_998,), (99_999,), (100_003,)]
    )
    assert_same_rows(
        call_tables.prune_by_id_range(stored_df, batch_df), [(5,), (99_998,), (99_999,)]
    )


def test_resent_timecard_preserves_other_weeks_and_sites(spark, store):
    load = file_loads.PAYROLL_LOAD

    def merge_timecards(first_file_id, batches):
        rows = [
            (
                first_file_id + n,
                site,
                date(2024, 3, day),
                "timecard",
                datetime(2024, 4, 1),
                BATCH["timecard"],
            )
            for n, (site, day) in enumerate(batches)
        ]
        with store.transaction():
            load.merge(store, make_df(spark, SCHEMAS["export_files"], rows))
        return set(store.folders(load.table))

    dirs_before = merge_timecards(
        0, [(site, day) for site in "abcdef" for day in (4, 11)]
    )
    assert (
        len(dirs_before) > 4 and len(dirs_before - merge_timecards(12, [("a", 4)])) == 1
    )
    assert_same_rows(
        store.read(load.table).select("file_id"), [(n,) for n in range(1, 13)]
    )


def test_corrected_day_rewrites_only_affected_account_bucket(spark, store):
    def merge_export(exported_day, durations):
        exported_at = datetime(2024, 3, exported_day)
        rows = [
            (f"{n}@x.test", date(2024, 3, 1), seconds, exported_at)
            for n, seconds in enumerate(durations)
        ]
        with store.transaction():
            merge_calling_time(store, make_df(spark, CALLING_DAYS.schema, rows))
        return set(store.folders(CALLING_TIME))

    dirs_before = merge_export(2, [60] * 20)
    assert (
        len(dirs_before) > 8
        and len(dirs_before - merge_export(3, [90] + [60] * 19)) == 1
    )
    totals_df = store.read(CALLING_TIME).select("work_days", "calling_seconds")
    assert_same_rows(totals_df, [(1, 90)] + [(1, 60)] * 19)


def test_site_backfill_resumes_and_reprocesses_only_resent_batches(
    spark, store, awkward_dir, monkeypatch
):
    tables = Tables.in_folder(spark, awkward_dir)
    reports_table = site_backfill.SITE_SCORECARDS
    original_batch_scorecards = site_backfill.batch_scorecards
    batch_counts = []

    def fail_on_second_commit(inputs, batches):
        batch_counts.append(batches.count())
        if len(batch_counts) == 2:
            raise InterruptedError
        return original_batch_scorecards(inputs, batches)

    monkeypatch.setattr(site_backfill, "batch_scorecards", fail_on_second_commit)
    with pytest.raises(InterruptedError):
        site_backfill.backfill(store, tables, weeks_per_commit=2)
    store = TableStore(spark, store.folder)
    site_backfill.backfill(store, tables, weeks_per_commit=2)
    assert len(batch_counts) == 3
    assert_matches_sql(
        store.read(reports_table),
        get_sql_definition("weekly_site_scorecards"),
        awkward_dir,
    )
    skipped_query = "SELECT site, week_start, missing_kinds, broken_kinds FROM batches WHERE NOT runnable"
    assert_same_rows(
        site_backfill.get_skipped_batches(store),
        run_query(skipped_query, awkward_dir, batches="export_batch_validation"),
    )

    week = date(2024, 3, 4)
    corrected_csv = BATCH["timecard"].replace("40.00", "38.00")
    resent_file = (99, "edge", week, "timecard", datetime(2024, 5, 1), corrected_csv)
    other_sites_df = store.read(reports_table).where("site != 'edge'")
    files_df = tables.export_files.union(
        make_df(spark, SCHEMAS["export_files"], [resent_file])
    )
    lookups = {"login_aliases": tables.login_aliases, "nicknames": tables.nicknames}
    site_backfill.backfill(store, Tables.of(export_files=files_df, **lookups))
    assert batch_counts[3:] == [1]
    report_df = site_backfill.read_site_report(store, "edge", week)
    assert {row.paid_hours for row in report_df.collect()} == {38.0, 2.0}
    assert_same_rows(store.read(reports_table).where("site != 'edge'"), other_sites_df)
