"""Data quality checks for the leads sheet and its claimed sets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from dialtally.domain import calls, dialer
from dialtally.functions.times import SECONDS_PER_DAY, seconds_between
from dialtally.operators.aggregates import union_by_name, total, sum_columns
from dialtally.operators.joins import lookup_join, replace_from_lookup
from dialtally.operators.ordered import with_previous_row
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.sources.tables import Tables

LATE_AFTER = timedelta(hours=24)
# Expected bonus format. Non-null values that do not match still count as sets.
_BONUS_PATTERN = r"\A\$\d++\.\d\d\z"


def compute_daily_quality(call_log: DataFrame) -> DataFrame:
    """Count rows, duplicates, edits and failures of each quality check per ``logged_day``.

    Edits are computed as distinct versions minus first versions. This uses only aggregations, so
    it scales to calls with a very large number of versions.
    """
    logged_day = col("logged_at").cast("date").alias("logged_day")
    issue_conditions = {
        "no_caller": col("caller").isNull(),
        "no_time": col("call_time").isNull(),
        "bad_time": col("call_time").isNotNull() & col("call_ts").isNull(),
        "late_rows": col("logged_at") > col("call_ts") + LATE_AFTER,
        "no_bonus": col("bonus").isNull(),
        "odd_bonus": ~col("bonus").rlike(_BONUS_PATTERN),
    }
    daily_counts = (
        calls.with_call_time(call_log)
        .groupBy(logged_day)
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )
    versions = call_log.select("call_id", "logged_at").distinct()
    first_versions = call_log.groupBy("call_id").agg(
        F.min("logged_at").alias("logged_at")
    )
    return (
        union_by_name(
            daily_counts,
            versions.select(logged_day, lit(1).alias("versions")),
            first_versions.select(logged_day, lit(1).alias("originals")),
        )
        .groupBy("logged_day")
        .agg(
            *sum_columns("row_count"),
            (total("row_count") - total("versions")).alias("repeats"),
            (total("versions") - total("originals")).alias("edits"),
            *sum_columns(*issue_conditions),
        )
    )


def find_unsupported_sets(tables: Tables, period: Period) -> DataFrame:
    """Return the period's claimed sets where the agent has no dialer calling time that day."""
    claimed_sets = calls.get_claimed_sets(
        tables.call_log, tables.login_aliases, ["bonus"]
    )
    daily_calling_time = (
        dialer.with_calling_seconds(dialer.get_valid_account_days(tables.agent_states))
        .groupBy(dialer.account_agent(), col("work_day").alias("call_day"))
        .agg(F.max("calling_seconds").alias("calling_seconds"))
    )
    seconds = col("calling_seconds")
    reason = when(seconds.isNull(), "no_state_row").when(
        seconds == 0, "no_calling_time"
    )
    period_sets = claimed_sets.where(period.contains(col("call_day")))
    return (
        lookup_join(period_sets, daily_calling_time, ["agent", "call_day"])
        .select(*claimed_sets.columns, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def find_duplicate_claims(
    call_log: DataFrame,
    login_aliases: DataFrame,
    within_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Return sets made at most ``within_seconds`` after the previous set for the same lead."""
    latest = calls.latest_calls(
        calls.parse_set_calls(call_log), ["login", "lead_id", "call_ts"]
    )
    sets = calls.with_agent(
        latest.dropna(subset=["lead_id", "call_ts"]), login_aliases, call_log
    )
    paired = with_previous_row(
        sets, ["lead_id"], calls.CALL_ORDER, ["call_id", "call_ts", "agent"]
    )
    return paired.select(
        "call_id",
        "lead_id",
        "call_ts",
        "agent",
        col("previous.call_id").alias("previous_call_id"),
        col("previous.agent").alias("previous_agent"),
        seconds_between(col("previous.call_ts"), col("call_ts")).alias("gap_seconds"),
    ).where(col("gap_seconds") <= within_seconds)


def compute_restatement(
    call_log: DataFrame, login_aliases: DataFrame, period: Period
) -> DataFrame:
    """Compare each agent's set count as first reported at period end with the current count.

    Each snapshot uses the latest version of each call available at that time. Agents with no
    changes are excluded.
    """
    credited_login = when(period.contains(col("call_day")), col("login"))
    on_time_logged_at = when(
        col("logged_at").cast("date") <= period.end, col("logged_at")
    )
    transitions = (
        calls.parse_set_calls(call_log)
        .groupBy("call_id")
        .agg(
            max_by(credited_login, on_time_logged_at).alias("first"),
            max_by(credited_login, "logged_at").alias("final"),
        )
        .groupBy("first", "final")
        .agg(count("*").alias("calls"))
    )
    for snapshot in ("first", "final"):
        transitions = replace_from_lookup(
            transitions, snapshot, login_aliases.select("old_login", "new_login")
        )
    is_first = col("view") == "first"
    has_moved = col("has_moved")
    metric_conditions = {
        "first_sets": is_first,
        "final_sets": ~is_first,
        "gained": ~is_first & has_moved,
        "lost": is_first & has_moved,
    }
    return (
        transitions.withColumn("has_moved", ~col("first").eqNullSafe(col("final")))
        .unpivot(["has_moved", "calls"], ["first", "final"], "view", "agent")
        .where(col("agent").isNotNull())
        .groupBy("agent")
        .agg(
            *(
                total(when(condition, col("calls"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .where("gained > 0 OR lost > 0")
    )


def call_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicates, edits, late rows, invalid times and malformed bonuses."""
    return compute_daily_quality(Tables.in_folder(spark, data_dir).call_log)


def sets_without_calling_time(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """List the sets claimed for a day on which the dialer shows no calling time."""
    return find_unsupported_sets(Tables.in_folder(spark, data_dir), period)


def repeated_set_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat sets for the same lead within a week to prevent duplicate bonus payments."""
    tables = Tables.in_folder(spark, data_dir)
    return find_duplicate_claims(tables.call_log, tables.login_aliases)


def sets_restatement(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Show how late-arriving rows and edits changed set counts for a previously reported period."""
    tables = Tables.in_folder(spark, data_dir)
    return compute_restatement(tables.call_log, tables.login_aliases, period)
