"""Dialer exports: crosstabs of call outcomes per account and daily durations per agent state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from dialtally.functions.names import display_name, email_login
from dialtally.functions.times import duration_seconds, parse_work_day
from dialtally.operators.aggregates import get_latest_rows, row_total
from dialtally.operators.columns import (
    numeric_column_names,
    quoted,
    with_column_evaluated_once,
)

OUTCOME_PREFIX = "n_"
NO_TEAM = "(none)"
# The states that count as calling time, and the five states that make up logged-in time.
CALLING_STATES = ("on_call", "ready")
ACTIVITY_STATES = ("on_call", "ready", "after_call_work", "not_ready", "ringing")


def account_agent() -> Column:
    """Return the account's login as ``agent``. Case is preserved, unlike for caller logins."""
    return email_login(col("email")).alias("agent")


def account_name() -> Column:
    """Return the account's display name as ``agent_name``, the join key for payroll."""
    return display_name(col("first_name"), col("last_name")).alias("agent_name")


def team(agent_group: Column | str = "agent_group") -> Column:
    """Return the agent group as ``team``, defaulting to ``NO_TEAM`` when null."""
    return coalesce(agent_group, lit(NO_TEAM)).alias("team")


def drop_missing_accounts(df: DataFrame) -> DataFrame:
    """Drop dialer rows with a null ``email``."""
    return df.where(col("email").isNotNull())


def outcome_columns(crosstab: DataFrame) -> list[str]:
    """Return the names of all outcome count columns in a crosstab."""
    return [
        name
        for name in numeric_column_names(crosstab)
        if name.startswith(OUTCOME_PREFIX)
    ]


def outcome_total(crosstab: DataFrame) -> Column:
    """Sum each row's calls across all outcomes, returning 0 if every count is null."""
    return row_total(outcome_columns(crosstab))


def outcome_names(columns: Sequence[str]) -> Column:
    """Return an array of the outcome names for the given count columns."""
    return lit([name.removeprefix(OUTCOME_PREFIX) for name in columns]).cast(
        "array<string>"
    )


def aggregate_per_outcome(agg_template: str, columns: Sequence[str]) -> Column:
    """Apply a SQL aggregate template such as ``sum({})`` to each outcome column.

    Returns an array with one count per column, with nulls replaced by 0.
    """
    count_exprs = (
        f"coalesce({agg_template.format(quoted(name))}, 0)" for name in columns
    )
    return expr(f"CAST(array({', '.join(count_exprs)}) AS array<bigint>)")


def seconds_column(state: str) -> str:
    """Return the name of the column that holds a state's duration in seconds."""
    return f"{state}_seconds"


def with_seconds(states: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``<state>_seconds`` for the named states. Invalid durations become null."""
    seconds_cols = {seconds_column(name): duration_seconds(col(name)) for name in names}
    return states.withColumns(seconds_cols)


def with_calling_seconds(states: DataFrame) -> DataFrame:
    """Add ``calling_seconds``, the sum of on-call and ready time. Invalid durations count as 0."""
    calling_seconds = row_total([seconds_column(name) for name in CALLING_STATES])
    return with_seconds(states, CALLING_STATES).withColumn(
        "calling_seconds", calling_seconds
    )


def has_invalid_duration(names: Sequence[str]) -> Column:
    """Check whether any named duration is non-null but unparseable. Requires ``with_seconds``."""
    conditions = (
        f"({name} IS NOT NULL AND {seconds_column(name)} IS NULL)" for name in names
    )
    return expr(" OR ".join(conditions))


def with_work_day(states: DataFrame) -> DataFrame:
    """Parse ``work_day`` as a date. Invalid values become null."""
    return with_column_evaluated_once(
        states, "work_day", parse_work_day(col("work_day"))
    )


def get_valid_account_days(agent_states: DataFrame) -> DataFrame:
    """Return rows with an account and a valid ``work_day``, including duplicates and re-exports."""
    return with_work_day(drop_missing_accounts(agent_states)).where(
        col("work_day").isNotNull()
    )


def latest_days(account_days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest export per account and day, with its keys, ``columns`` and ``exported_at``."""
    versions = account_days.select("email", "work_day", *columns, "exported_at")
    return get_latest_rows(versions, ["email", "work_day"], ["exported_at"])
