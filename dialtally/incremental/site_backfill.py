"""Resumable, idempotent backfill of the weekly scorecards for every site."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, when

from dialtally.domain import inbox
from dialtally.domain.inbox import BATCH_KEYS
from dialtally.period import to_epoch_day
from dialtally.plans.sites import batch_scorecards, validate_batches, with_export_files
from dialtally.sources.exports import KINDS
from dialtally.sources.scratch import materialize, resolve_output_path
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import Tables

SITE_SCORECARDS = StoredTable(
    "site_scorecards",
    "site string, week_start date, agent_name string, dials bigint, contacts bigint, sets bigint, "
    "sets_per_dial_pct double, sets_per_contact double, calling_hours double, whole_hours bigint, "
    "calling_hours_rounded double, sets_per_hour double, paid_hours double, utilization_pct double",
    keys=BATCH_KEYS,
    partition="unix_date(week_start)",
)
HANDLED_BATCHES = StoredTable(
    "handled_batches",
    "site string, week_start date, missing_kinds string, broken_kinds string, runnable boolean, "
    "file_ids array<bigint>",
    keys=BATCH_KEYS,
    partition="unix_date(week_start)",
)


def find_pending_batches(export_files: DataFrame, processed: DataFrame) -> DataFrame:
    """Find batches whose latest files differ from those last processed, using only metadata."""
    file_ids = sort_array(collect_list(when(col("kind").isin(*KINDS), col("file_id"))))
    current = (
        inbox.get_latest_file_metadata(export_files)
        .groupBy(*BATCH_KEYS)
        .agg(file_ids.alias("file_ids"))
    )
    return current.join(processed, [*BATCH_KEYS, "file_ids"], "left_anti").select(
        *BATCH_KEYS
    )


def backfill(store: TableStore, tables: Tables, weeks_per_commit: int = 4) -> None:
    """Bring ``SITE_SCORECARDS`` up to date with the inbox, oldest weeks first.

    Only new and resent batches are computed. Each transaction commits ``weeks_per_commit`` weeks
    of reports along with their processed file ids, so an interruption loses at most that much
    work. If a resent file invalidates a batch, its report is deleted. Later changes to aliases or
    nicknames do not trigger reprocessing of completed batches.
    """
    pending = materialize(
        find_pending_batches(tables.export_files, store.read(HANDLED_BATCHES))
    )
    weeks = sorted(
        week for (week,) in pending.select("week_start").distinct().collect()
    )
    for start in range(0, len(weeks), weeks_per_commit):
        week_filter = col("week_start").isin(weeks[start : start + weeks_per_commit])
        inputs = with_export_files(tables, tables.export_files.where(week_filter))
        validated = validate_batches(inputs.export_files)
        batches = materialize(validated.join(pending, list(BATCH_KEYS), "left_semi"))
        with store.transaction():
            store.upsert(
                SITE_SCORECARDS, batch_scorecards(inputs, batches), replacing=batches
            )
            store.upsert(HANDLED_BATCHES, batches)


def read_site_report(store: TableStore, site: str, week_start: date) -> DataFrame:
    """Read the stored scorecard for one site and week, scanning only that week's partition."""
    return store.read(SITE_SCORECARDS, [to_epoch_day(week_start)]).where(
        col("site") == site
    )


def get_skipped_batches(store: TableStore) -> DataFrame:
    """Return the batches that have no report, with their missing and invalid export kinds."""
    skipped = store.read(HANDLED_BATCHES).where(~col("runnable"))
    return skipped.select(*BATCH_KEYS, "missing_kinds", "broken_kinds")


def weekly_site_scorecards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scorecards for every site and week. Rerun with the same ``output_dir`` to resume."""
    store = TableStore(spark, resolve_output_path(spark, output_dir, "site_scorecards"))
    backfill(store, Tables.in_folder(spark, data_dir))
    return store.read(SITE_SCORECARDS)
