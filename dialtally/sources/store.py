"""Incrementally updated Parquet tables with atomic multi-table transactions.

Parquet files are immutable, so an update writes the affected partitions to a new directory. It
becomes visible when a small JSON commit file lists the current directories of each table. A job
that fails before committing changes nothing, and readers never see a partial update.

    <store>/commits/<version // 1000>/<version>.json
    <store>/<table>/<write id>/part=<partition>/*.parquet

A store supports only one writer at a time.
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from dialtally.sources import files

logger = logging.getLogger(__name__)

# Compact a partition once appends have spread it over more than this many directories.
MOST_FOLDERS = 32

_UNPARTITIONED = "0"


@dataclass(frozen=True)
class StoredTable:
    """A table definition: name, schema, upsert ``keys`` and partition expression.

    ``partition`` is a SQL expression that maps each row to an integer, such as a day or an ID
    range. It should have at most a few thousand distinct values, and only a few per batch.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition: str = _UNPARTITIONED

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column names to SQL types, in schema order."""
        fields = StructType.fromDDL(self.schema)
        return {field.name: field.dataType.simpleString() for field in fields}

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``, or ``[0]`` for an unpartitioned table."""
        if self.partition == _UNPARTITIONED:
            return [0]
        return [
            value for (value,) in df.selectExpr(self.partition).distinct().collect()
        ]


class TableStore:
    """A snapshot of a store's committed tables when opened, plus this instance's own writes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._commits = files.join_path(self.folder, "commits")
        self._in_transaction = False
        self._state = self._last_commit()

    def _last_commit(self) -> dict:
        for shard in reversed(files.list_names(self.spark, self._commits)):
            shard_dir = files.join_path(self._commits, shard)
            for name in reversed(files.list_names(self.spark, shard_dir)):
                if name.endswith(".json"):
                    return json.loads(
                        files.read_text(self.spark, files.join_path(shard_dir, name))
                    )
        return {"version": 0, "applied": {}, "tables": {}}

    def _commit(self) -> None:
        version = self._state["version"] = self._state["version"] + 1
        # Shard the commit log: streams commit often, and a flat directory would be slow to list.
        shard_dir = files.join_path(self._commits, f"{version // 1000:07d}")
        files.create_text_file(
            self.spark, shard_dir, f"{version:010d}.json", json.dumps(self._state)
        )
        logger.info("Committed version %d of %s", version, self.folder)

    def has_applied(self, source: str, offset: int) -> bool:
        """Return whether a transaction was committed for ``source`` at or after ``offset``."""
        return self._state["applied"].get(source, -1) >= offset

    @contextmanager
    def transaction(self, source: str | None = None, offset: int = 0) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back if it raises.

        ``source`` and ``offset`` are recorded in the same commit for use by ``has_applied``.
        """
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            if source is not None:
                self._state["applied"][source] = offset
            self._commit()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def folders(
        self, table: StoredTable, partitions: Iterable[int] | None = None
    ) -> list[str]:
        """Return a table's current data directories, optionally limited to ``partitions``."""
        manifest = self._state["tables"].get(table.name, {})
        selected_partitions = (
            manifest if partitions is None else sorted(set(map(str, partitions)))
        )
        return [
            files.join_path(self.folder, table.name, write_id, f"part={partition}")
            for partition in selected_partitions
            for write_id in manifest.get(partition, [])
        ]

    def read(
        self, table: StoredTable, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table or the given partitions, unaffected by later writes."""
        paths = self.folders(table, partitions)
        if paths:
            return self.spark.read.schema(table.schema).parquet(*paths)
        null_exprs = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.types.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data, unless compaction is due."""
        self.rewrite(table, [], df)

    def rewrite(
        self, table: StoredTable, partitions: Iterable[int], df: DataFrame
    ) -> None:
        """Truncate the given partitions, then append ``df``."""
        if not self._in_transaction:
            raise RuntimeError("Stored tables can only be changed within a transaction")
        write_id = uuid.uuid4().hex
        write_dir = files.join_path(self.folder, table.name, write_id)
        cast_exprs = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.types.items()
        ]
        rebalance_cols = [] if table.partition == _UNPARTITIONED else ["part"]
        # Union onto the empty table so the write runs in the store's session. A micro-batch's
        # session may have AQE disabled, and rebalancing needs AQE to split skewed partitions.
        (
            self.read(table, [])
            .union(df.selectExpr(*cast_exprs))
            .withColumn("part", expr(table.partition))
            .hint("rebalance", *rebalance_cols)
            .sortWithinPartitions("part", *table.keys)
            .write.partitionBy("part")
            .parquet(write_dir)
        )
        manifest = self._state["tables"].setdefault(table.name, {})
        for partition in partitions:
            manifest.pop(str(partition), None)
        for name in files.list_names(self.spark, write_dir):
            if name.startswith("part="):
                manifest.setdefault(name.removeprefix("part="), []).append(write_id)
        self.compact(table, MOST_FOLDERS)

    def merge(
        self,
        table: StoredTable,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[int]:
        """Rewrite the partitions of ``df`` by applying ``merge_fn`` to their existing and new rows.

        Returns the affected partitions. ``df`` is evaluated twice, so cache it if it is expensive.
        """
        affected_partitions = table.partitions_of(df)
        if affected_partitions:
            combined_df = self.read(table, affected_partitions).unionByName(
                df.select(*table.types)
            )
            self.rewrite(table, affected_partitions, merge_fn(combined_df))
        return affected_partitions

    def upsert(
        self, table: StoredTable, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert ``df``, deleting existing rows whose keys match ``replacing`` (default: ``df``).

        ``replacing`` must contain the table's keys and the columns in its partition expression.
        It is evaluated more than once, as is ``df`` when ``replacing`` is omitted.
        """
        delete_keys_df = df if replacing is None else replacing
        affected_partitions = (
            table.partitions_of(delete_keys_df) if self.folders(table) else []
        )
        if self.folders(table, affected_partitions):
            keys = list(table.keys)
            unchanged_df = self.read(table, affected_partitions).join(
                delete_keys_df.select(*keys), keys, "left_anti"
            )
            df = unchanged_df.unionByName(df.select(*table.types))
        self.rewrite(table, affected_partitions, df)

    def compact(self, table: StoredTable, max_dirs: int = 1) -> None:
        """Compact partitions that span more than ``max_dirs`` directories."""
        manifest = self._state["tables"].get(table.name, {})
        fragmented = [
            int(partition)
            for partition, write_ids in manifest.items()
            if len(write_ids) > max_dirs
        ]
        if fragmented:
            self.rewrite(table, fragmented, self.read(table, fragmented))

    def unused_folders(self, table: StoredTable) -> list[str]:
        """Return the table's superseded and orphaned directories, for a retention job to expire.

        Call only when no transaction is running, and let readers of older snapshots finish
        before deleting anything.
        """
        table_dir = files.join_path(self.folder, table.name)
        partition_dirs = {
            files.join_path(table_dir, write_id, name)
            for write_id in files.list_names(self.spark, table_dir)
            for name in files.list_names(
                self.spark, files.join_path(table_dir, write_id)
            )
            if name.startswith("part=")
        }
        return sorted(partition_dirs - set(self.folders(table)))
