"""Load raw CSV exports from the inbox into typed tables, processing each file at most once."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, left, length, posexplode, size, when

from dialtally.domain import calls, dialer, inbox, timecards
from dialtally.functions.numbers import parse_count
from dialtally.incremental.deliveries import merge_new_files, find_upserts
from dialtally.incremental.dialer_tables import SECONDS_SCHEMA
from dialtally.sources import exports
from dialtally.sources.csv_text import cell_at
from dialtally.sources.scratch import cached
from dialtally.sources.store import StoredTable, TableStore

# A resent file rewrites only the partition for its week and site bucket.
SITE_BUCKETS = 8
WEEK_SITE_PARTITION = (
    f"unix_date(week_start) * {SITE_BUCKETS}L + pmod(hash(site), {SITE_BUCKETS})"
)


def _define_file_table(name: str, schema: str) -> StoredTable:
    return StoredTable(name, schema, ("file_id",), WEEK_SITE_PARTITION)


@dataclass(frozen=True)
class FileLoad:
    """An incremental load of export files of the given kinds into a table.

    With ``current_only``, a resent file, even an empty one, replaces all rows from the previous
    file of its batch; otherwise every file is kept. Rows matching the SQL predicate ``rejects``
    are written to the ``quarantine`` table instead.
    """

    kinds: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    table: StoredTable
    current_only: bool = False
    rejects: str | None = None

    @property
    def quarantine(self) -> StoredTable:
        """The table of rejected rows, with the same schema as the target table."""
        return replace(self.table, name=f"{self.table.name}_quarantine")

    @property
    def ledger(self) -> StoredTable:
        """The table that tracks which files are loaded in the target table."""
        return StoredTable(
            f"{self.table.name}_files",
            inbox.FILE_METADATA_SCHEMA,
            keys=inbox.EXPORT_KEYS if self.current_only else ("file_id",),
            partition="unix_date(week_start)",
        )

    def merge(self, store: TableStore, delivery: DataFrame) -> None:
        """Load the new or updated files in a delivery, skipping the rest without parsing them."""
        files = inbox.filter_by_kind(delivery, self.kinds)
        ledger = self.ledger
        new_files = find_upserts(
            inbox.select_file_metadata(files),
            store.read(ledger),
            ledger.keys,
            inbox.VERSION_ORDER,
        )
        with cached(new_files):
            if not new_files.isEmpty():
                parsed = self.parse(inbox.filter_by_file_ids(files, new_files)).select(
                    *self.table.types
                )
                self._store_rows(store, parsed, new_files.select("replaced.*").dropna())
                store.upsert(ledger, new_files)

    def _store_rows(
        self, store: TableStore, parsed: DataFrame, superseded: DataFrame
    ) -> None:
        if self.rejects is None:
            store.upsert(self.table, parsed, replacing=superseded)
            return
        is_rejected = expr(self.rejects)
        with cached(parsed):
            store.upsert(self.table, parsed.where(~is_rejected), replacing=superseded)
            store.upsert(
                self.quarantine, parsed.where(is_rejected), replacing=superseded
            )

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> DataFrame:
        """Load the whole inbox in ``data_dir`` and return the union of loaded and rejected rows."""
        name = self.table.name
        store = merge_new_files(
            spark, data_dir, "export_files", self.merge, output_dir, name
        )
        return store.read(self.table).unionByName(store.read(self.quarantine))


def parse_call_files(files: DataFrame) -> DataFrame:
    """Parse call records and their timestamps; ``load_status`` gives the reason a row is invalid."""
    records = exports.parse_exports(files, "calls")
    status = (
        when(size(exports.missing_headers("calls")) > 0, "bad_header")
        .when(col("call_time").isNull(), "no_time")
        .when(col("call_ts").isNull(), "bad_time")
        .otherwise("ok")
    )
    return calls.with_call_time(records).withColumn("load_status", status)


def parse_crosstab_files(files: DataFrame) -> DataFrame:
    """Unpivot all outcome counts to one row per non-empty cell; ``calls`` is null for text cells."""
    heading = col("heading")
    return (
        exports.parse_crosstabs(files)
        .select("*", posexplode("header").alias("index", "heading"))
        .withColumn("cell", cell_at(col("index")))
        .where(heading.endswith(exports.COUNT_SUFFIX) & col("cell").isNotNull())
        .withColumns(
            {
                "column_no": col("index") + 1,
                "outcome": left(heading, length(heading) - len(exports.COUNT_SUFFIX)),
                "calls": parse_count(col("cell")),
            }
        )
    )


def parse_state_files(files: DataFrame) -> DataFrame:
    """Parse state records, including their dates and durations, and add ``load_status``."""
    records = exports.parse_exports(files, "states")
    status = (
        when(col("email").isNull(), "no_agent")
        .when(col("work_day").isNull(), "bad_day")
        .when(dialer.has_invalid_duration(exports.STATE_COLUMNS), "bad_duration")
        .otherwise("ok")
    )
    typed = dialer.with_seconds(dialer.with_work_day(records), exports.STATE_COLUMNS)
    return typed.withColumn("load_status", status)


def parse_timecard_files(files: DataFrame) -> DataFrame:
    """Parse each timecard record into its position in the file and first six cells as strings."""
    return exports.parse_exports(files, "timecard")


def total_timecard_files(files: DataFrame) -> DataFrame:
    """Count the total lines and sum their paid hours per timecard file and employee."""
    return (
        timecards.get_employee_totals(parse_timecard_files(files))
        .groupBy(*inbox.BATCH_KEYS, "file_id", "employee.employee_no")
        .agg(count("*").alias("total_lines"), F.sum("paid").alias("paid_hours"))
    )


CALL_LOAD = FileLoad(
    kinds=("calls",),
    parse=parse_call_files,
    table=_define_file_table(
        "branch_calls",
        "file_id bigint, record_no bigint, site string, call_ts timestamp_ntz, caller string, "
        "bonus string, load_status string, call_time string, week_start date",
    ),
    rejects="load_status != 'ok'",
)
OUTCOME_LOAD = FileLoad(
    kinds=exports.CROSSTAB_KINDS,
    parse=parse_crosstab_files,
    table=_define_file_table(
        "branch_outcomes",
        "file_id bigint, record_no bigint, column_no int, site string, week_start date, "
        "kind string, email string, outcome string, calls bigint, cell string",
    ),
    current_only=True,
    rejects="calls IS NULL",
)
STATE_LOAD = FileLoad(
    kinds=("states",),
    parse=parse_state_files,
    table=_define_file_table(
        "branch_states",
        "file_id bigint, record_no bigint, site string, email string, work_day date, "
        f"{SECONDS_SCHEMA}, load_status string, week_start date",
    ),
    current_only=True,
    rejects="load_status != 'ok'",
)
TIMECARD_LOAD = FileLoad(
    kinds=("timecard",),
    parse=parse_timecard_files,
    table=_define_file_table(
        "branch_timecards",
        "file_id bigint, record_no bigint, site string, week_start date, "
        "c0 string, c1 string, c2 string, c3 string, c4 string, c5 string",
    ),
)
PAYROLL_LOAD = FileLoad(
    kinds=("timecard",),
    parse=total_timecard_files,
    table=_define_file_table(
        "payroll_history",
        "site string, week_start date, employee_no string, total_lines bigint, "
        "paid_hours double, file_id bigint",
    ),
    current_only=True,
)


def load_call_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all call sheets. Invalid records are quarantined with their reason and raw call time."""
    return CALL_LOAD.run(spark, data_dir, output_dir).drop("call_time", "week_start")


def load_outcome_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest crosstabs into one long-format table, quarantining non-numeric cells."""
    return OUTCOME_LOAD.run(spark, data_dir, output_dir).drop("cell")


def load_state_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest state files as dates and seconds, quarantining invalid records."""
    return STATE_LOAD.run(spark, data_dir, output_dir).drop("week_start")


def load_timecard_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all timecards as numbered raw records, so totals can later be matched to employees."""
    return TIMECARD_LOAD.run(spark, data_dir, output_dir).drop(*inbox.BATCH_KEYS)


def payroll_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute paid hours per site, week and employee; a resent file replaces its whole week."""
    return PAYROLL_LOAD.run(spark, data_dir, output_dir)
