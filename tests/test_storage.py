"""Tests for the table store, result publishing and scratch paths."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from dialtally.audits.dialer_exports import drop_empty_outcome_columns
from dialtally.plans import bonuses, worksheets
from dialtally.sources.reports import publish, read_published
from dialtally.sources.scratch import new_scratch_path
from dialtally.sources.store import StoredTable, TableStore
from tests.building import make_df
from tests.comparing import assert_same_rows, run_query

TABLE = StoredTable("things", "id int, day int, label string", ("id",), "day")
ROWS = [(1, -1, "a"), (2, 1, "b"), (3, 2, "c")]


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = TableStore(spark, str(tmp_path))
    with seeded_store.transaction("feed", 0):
        seeded_store.append(TABLE, make_df(spark, TABLE.schema, ROWS))
    return seeded_store


def test_upsert_rewrites_only_affected_partitions(spark, store):
    snapshot_df = store.read(TABLE)
    unchanged_dirs = store.folders(TABLE, [-1])
    replaced_dirs = store.folders(TABLE, [1, 2])
    with store.transaction():
        replaced_keys_df = make_df(spark, "id int, day int", [(2, 1), (3, 2)])
        store.upsert(
            TABLE,
            make_df(spark, TABLE.schema, [(2, 5, None)]),
            replacing=replaced_keys_df,
        )
    reopened_store = TableStore(spark, store.folder)
    assert_same_rows(reopened_store.read(TABLE), [(1, -1, "a"), (2, 5, None)])
    assert reopened_store.folders(TABLE, [-1]) == unchanged_dirs
    assert reopened_store.unused_folders(TABLE) == replaced_dirs
    assert_same_rows(snapshot_df, ROWS)


def test_interrupted_transaction_rolls_back(spark, store):
    with pytest.raises(InterruptedError), store.transaction("feed", 1):
        store.upsert(TABLE, make_df(spark, TABLE.schema, [(1, -1, "changed")]))
        assert_same_rows(TableStore(spark, store.folder).read(TABLE), ROWS)
        raise InterruptedError
    for reader in (store, TableStore(spark, store.folder)):
        assert_same_rows(reader.read(TABLE), ROWS)
        assert reader.has_applied("feed", 0) and not reader.has_applied("feed", 1)


def test_rejects_writes_outside_transaction_and_conflicting_commits(spark, store):
    with pytest.raises(RuntimeError, match="transaction"):
        store.append(TABLE, store.read(TABLE))
    concurrent_writer = TableStore(spark, store.folder)
    with store.transaction():
        pass
    with pytest.raises(FileExistsError), concurrent_writer.transaction():
        pass


def test_compaction_preserves_rows(spark, store):
    with store.transaction():
        store.append(TABLE, make_df(spark, TABLE.schema, [(4, 1, "d")]))
        store.compact(TABLE)
    assert len(store.folders(TABLE)) == 3
    assert_same_rows(store.read(TABLE), [*ROWS, (4, 1, "d")])


def test_append_auto_compacts_when_folder_limit_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr("dialtally.sources.store.MOST_FOLDERS", 2)
    new_rows = [(4, 1, "d"), (5, 1, "e")]
    for row, expected_folder_count in zip(new_rows, (2, 1)):
        with store.transaction():
            store.append(TABLE, make_df(spark, TABLE.schema, [row]))
        assert len(store.folders(TABLE, [1])) == expected_folder_count
    assert_same_rows(store.read(TABLE), [*ROWS, *new_rows])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_publish_preserves_previous_version(spark, tmp_path, file_format):
    df = make_df(
        spark, "name string, share double", [(' a,"é"\nb ', 1 / 3), (None, None)]
    )
    output_dir = str(tmp_path / "result")
    publish(df, output_dir, file_format)
    with pytest.raises(Exception, match="broken"):
        publish(
            spark.range(1).where(raise_error("broken").isNull()),
            output_dir,
            file_format,
        )
    assert_same_rows(read_published(spark, output_dir), df)


def test_publish_writes_plain_parquet_and_archives_previous_version(spark, tmp_path):
    for row_count in (2, 3):
        publish(spark.range(row_count), str(tmp_path / "result"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [(0,), (1,), (2,)])
    assert pq.read_table(list((tmp_path / "result").rglob("*.parquet"))).num_rows == 3
    (archived_dir,) = (tmp_path / "_earlier" / "result").iterdir()
    assert pq.read_table(archived_dir).num_rows == 2


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="7", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs://shared/tmp/"}
    )
    assert new_scratch_path(configured_session, "step").startswith(
        "hdfs://shared/tmp/dialtally-7/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "step")


def test_published_crosstabs_drop_only_empty_columns(spark, awkward_dir, tmp_path):
    column_usage = drop_empty_outcome_columns(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert not all(row.kept for row in column_usage)
    for table in ("contact_counts", "dial_counts"):
        pruned_df = read_published(spark, str(tmp_path / f"used_{table}"))
        retained_columns = {
            row.column_name
            for row in column_usage
            if row.table_name == table and row.kept
        }
        assert {
            name for name in pruned_df.columns if name.startswith("n_")
        } == retained_columns
        assert_same_rows(
            pruned_df,
            run_query(
                f"SELECT {', '.join(pruned_df.columns)} FROM {table}", awkward_dir
            ),
        )
    assert_same_rows(worksheets.used_dial_columns(spark, awkward_dir), pruned_df)


def test_held_bonuses_are_written_for_review(spark, awkward_dir, tmp_path):
    payouts_df = bonuses.bonus_payouts(spark, awkward_dir, str(tmp_path))
    held_bonuses_df = read_published(spark, str(tmp_path / "held_bonuses"))
    assert_same_rows(
        held_bonuses_df.groupBy("agent", "week_start").count(),
        payouts_df.where("held_sets > 0").select("agent", "week_start", "held_sets"),
    )
