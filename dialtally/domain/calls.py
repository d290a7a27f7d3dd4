"""Transformations for the leads sheet, which has one row per saved version of a logged call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lower, trim, when

from dialtally.functions.times import CALL_TIME_FORMATS, parse_call_time
from dialtally.operators.aggregates import get_latest_rows, sum_columns
from dialtally.operators.columns import with_column_evaluated_once
from dialtally.operators.joins import replace_from_lookup

# Bonus value indicating that a call is not a set.
NO_BONUS = "$0.00"
NO_SOURCE = "(none)"
# Order calls by timestamp, breaking ties by call ID.
CALL_ORDER = ("call_ts", "call_id")


def is_set(no_bonus: str = NO_BONUS) -> Column:
    """Return whether a call is a set, meaning its bonus is not exactly ``no_bonus``.

    With the default of ``$0.00``, a blank bonus or ``$0`` still counts as a set.
    """
    return ~col("bonus").eqNullSafe(no_bonus)


def caller_login() -> Column:
    """Lowercase the caller's login to normalize manual entry. Whitespace is not trimmed."""
    return lower("caller")


def label_calls(call_log: DataFrame) -> DataFrame:
    """Add ``login``, ``is_set`` and, if ``lead_source`` is present, a normalized ``source``."""
    labels = {"login": caller_login(), "is_set": is_set()}
    if "lead_source" in call_log.columns:
        source = lower(trim("lead_source"))
        labels["source"] = when(source != "", source).otherwise(NO_SOURCE)
    return call_log.withColumns(labels)


def with_call_time(
    calls: DataFrame, formats: Sequence[str] = CALL_TIME_FORMATS
) -> DataFrame:
    """Add ``call_ts`` and ``call_day``; both are null if ``call_time`` cannot be parsed."""
    parsed = with_column_evaluated_once(
        calls, "call_ts", parse_call_time(col("call_time"), formats)
    )
    return parsed.withColumn("call_day", col("call_ts").cast("date"))


def typed_calls(
    call_log: DataFrame, formats: Sequence[str] = CALL_TIME_FORMATS
) -> DataFrame:
    """Return all call log rows with labels and parsed call times."""
    return with_call_time(label_calls(call_log), formats)


def get_attributed_calls(
    call_log: DataFrame, formats: Sequence[str] = CALL_TIME_FORMATS
) -> DataFrame:
    """Return the ``typed_calls`` rows that have both a caller and a valid call time."""
    return typed_calls(call_log.where("caller IS NOT NULL"), formats).where(
        "call_ts IS NOT NULL"
    )


def unreadable_calls(
    call_log: DataFrame, formats: Sequence[str] = CALL_TIME_FORMATS
) -> DataFrame:
    """Return raw rows whose ``call_time`` is non-null but unparseable. Reports exclude them."""
    call_time = col("call_time")
    return call_log.where(
        call_time.isNotNull() & parse_call_time(call_time, formats).isNull()
    )


def with_agent(
    calls: DataFrame, login_aliases: DataFrame, call_log: DataFrame | None = None
) -> DataFrame:
    """Add ``agent`` to each call by applying at most one alias mapping to its ``login``.

    If the source ``call_log`` is provided, hot key detection scans only its ``caller`` column.
    """
    alias_lookup = login_aliases.select("old_login", "new_login")
    source_keys = (
        None if call_log is None else call_log.select(caller_login().alias("agent"))
    )
    return replace_from_lookup(
        calls.withColumn("agent", col("login")), "agent", alias_lookup, source_keys
    )


def map_logins_to_agents(counts: DataFrame, login_aliases: DataFrame) -> DataFrame:
    """Replace ``login`` with ``agent`` in pre-aggregated counts, where the join key is not skewed.

    Rows for different logins of the same agent are not merged.
    """
    joined = counts.join(login_aliases, col("login") == col("old_login"), "left")
    agent = coalesce("new_login", "login").alias("agent")
    return joined.select(
        *(agent if name == "login" else name for name in counts.columns)
    )


def latest_calls(calls: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest version of each call, returning ``call_id`` and ``columns``."""
    versions = calls.select("call_id", "logged_at", *columns)
    return get_latest_rows(versions, ["call_id"], ["logged_at"]).drop("logged_at")


def parse_set_calls(call_log: DataFrame) -> DataFrame:
    """Return ``typed_calls`` with the call time and login nulled out for rows that are not sets.

    These rows still supersede earlier versions of the same call, but nulling their values avoids
    most of the parsing and shuffle cost.
    """
    masked_columns = {
        name: when(is_set(), col(name)) for name in ("call_time", "caller")
    }
    return typed_calls(call_log.withColumns(masked_columns))


def get_claimed_sets(
    call_log: DataFrame, login_aliases: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return calls whose latest version is a set with an ``agent`` and a valid ``call_day``."""
    latest = latest_calls(parse_set_calls(call_log), ["login", "call_day", *columns])
    attributed = with_agent(
        latest.dropna(subset=["login", "call_day"]), login_aliases, call_log
    )
    return attributed.select("call_id", "agent", "call_day", *columns)


def call_count_aggregates() -> list[Column]:
    """Return the ``calls`` and ``sets`` aggregate expressions for labelled calls."""
    return [count("*").alias("calls"), count_if("is_set").alias("sets")]


def count_calls_by_login(
    calls: DataFrame, login_aliases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``calls`` and ``sets`` by login and ``keys``, then map each login to its ``agent``.

    Aggregating first lets the alias join run on counts instead of individual calls.
    """
    return map_logins_to_agents(
        calls.groupBy("login", *keys).agg(*call_count_aggregates()), login_aliases
    )


def count_calls_by_agent(
    calls: DataFrame, login_aliases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the ``count_calls_by_login`` results across each agent's logins."""
    login_counts = count_calls_by_login(calls, login_aliases, keys)
    return login_counts.groupBy("agent", *keys).agg(*sum_columns("calls", "sets"))
