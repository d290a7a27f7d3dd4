"""Incremental tables built from the daily dialer exports, including late data and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, lead, struct, when

from dialtally.domain import dialer
from dialtally.functions.times import parse_work_day
from dialtally.incremental.deliveries import merge_new_files, find_upserts
from dialtally.sources.exports import STATE_COLUMNS
from dialtally.sources.scratch import cached
from dialtally.sources.store import StoredTable, TableStore
from dialtally.sources.tables import SCHEMAS

ACCOUNT_DAY_KEYS = ("email", "work_day")
WORK_DAY_PARTITION = "unix_date(work_day)"
ACCOUNT_BUCKET_PARTITION = "pmod(hash(email), 32)"
SECONDS_COLUMNS = tuple(map(dialer.seconds_column, STATE_COLUMNS))
SECONDS_SCHEMA = ", ".join(f"{name} bigint" for name in SECONDS_COLUMNS)
ROSTER_COLUMNS = ("agent_group", "first_name", "last_name")
_ROSTER_SCHEMA = ", ".join(f"{name} string" for name in ROSTER_COLUMNS)

CURRENT_DAYS = StoredTable(
    "current_days",
    f"email string, work_day date, agent_group string, {SECONDS_SCHEMA}, exported_at timestamp_ntz",
    keys=ACCOUNT_DAY_KEYS,
    partition=WORK_DAY_PARTITION,
)
REJECTED_DAYS = StoredTable(
    "rejected_days",
    f"{SCHEMAS['agent_states']}, reason string",
    partition="unix_date(trunc(CAST(exported_at AS date), 'month'))",
)
ROSTER_DAYS = StoredTable(
    "roster_days",
    f"email string, work_day date, {_ROSTER_SCHEMA}, exported_at timestamp_ntz",
    keys=ACCOUNT_DAY_KEYS,
    partition="unix_date(trunc(work_day, 'week'))",
)
ROSTER_HISTORY = StoredTable(
    "roster_history",
    f"email string, valid_from date, valid_to date, {_ROSTER_SCHEMA}",
    keys=("email",),
    partition=ACCOUNT_BUCKET_PARTITION,
)


def merge_days(store: TableStore, delivery: DataFrame) -> None:
    """Upsert the latest row per account and day into ``CURRENT_DAYS``, with durations in seconds.

    Rows with no account or an unparseable date are deduplicated and saved raw in ``REJECTED_DAYS``.
    """
    reason = when(col("email").isNull(), "no_agent").when(
        parse_work_day(col("work_day")).isNull(), "bad_day"
    )
    rejected = delivery.withColumn("reason", reason).where(col("reason").isNotNull())
    store.merge(REJECTED_DAYS, rejected, lambda df: df.distinct())
    typed = dialer.with_seconds(dialer.get_valid_account_days(delivery), STATE_COLUMNS)
    incoming = typed.select(*CURRENT_DAYS.types)
    existing = store.read(CURRENT_DAYS, CURRENT_DAYS.partitions_of(incoming))
    versions = existing.select(*ACCOUNT_DAY_KEYS, "exported_at")
    with cached(
        find_upserts(incoming, versions, ACCOUNT_DAY_KEYS, ["exported_at"])
    ) as changes:
        store.upsert(CURRENT_DAYS, changes)


def build_roster_versions(days: DataFrame) -> DataFrame:
    """Collapse one row per account and day into SCD Type 2 versions of the team and name.

    ``valid_to`` is the start date of the next version, or null for the current version.
    """
    attributes = struct(*ROSTER_COLUMNS)
    window = Window.partitionBy("email").orderBy("work_day")
    return (
        days.withColumn(
            "is_unchanged", attributes.eqNullSafe(lag(attributes).over(window))
        )
        .where(~col("is_unchanged"))
        .select(
            "email",
            col("work_day").alias("valid_from"),
            lead("work_day").over(window).alias("valid_to"),
            *ROSTER_COLUMNS,
        )
    )


def merge_roster(store: TableStore, delivery: DataFrame) -> None:
    """Update ``ROSTER_HISTORY``, the SCD Type 2 history of each account's team and name.

    A late-arriving day can split a version. The daily rows are needed to tell where the old values
    resume, so they are kept in ``ROSTER_DAYS``. Nearly all rows match the version in effect on
    their date, so history is rebuilt only for accounts with a row that does not.
    """
    incoming = dialer.get_valid_account_days(delivery).select(*ROSTER_DAYS.types)
    existing = store.read(ROSTER_DAYS, ROSTER_DAYS.partitions_of(incoming))
    history = store.read(ROSTER_HISTORY).select(
        struct("email", *ROSTER_COLUMNS).alias("version"), "valid_from", "valid_to"
    )
    matches_version = (struct("email", *ROSTER_COLUMNS) == col("version")) & expr(
        "work_day >= valid_from AND (valid_to IS NULL OR work_day < valid_to)"
    )
    with cached(
        find_upserts(incoming, existing, ACCOUNT_DAY_KEYS, ["exported_at"])
    ) as changes:
        store.upsert(ROSTER_DAYS, changes)
        accounts = (
            changes.join(history, matches_version, "left_anti")
            .select("email")
            .distinct()
        )
        days = store.read(ROSTER_DAYS).join(accounts, "email", "left_semi")
        store.upsert(ROSTER_HISTORY, build_roster_versions(days), replacing=accounts)


def agent_states_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a typed table of the latest row per account and day from the export history."""
    store = merge_new_files(
        spark, data_dir, "agent_states", merge_days, output_dir, "current_days"
    )
    return store.read(CURRENT_DAYS)


def agent_roster_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the roster history for point-in-time team lookups in historical reports."""
    store = merge_new_files(
        spark, data_dir, "agent_states", merge_roster, output_dir, "roster"
    )
    return store.read(ROSTER_HISTORY)
