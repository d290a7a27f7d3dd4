"""The agent scorecard pipeline.

    calls ---- count_sets --+
    contacts -------------- add_contacts --+
    dials -------------------------------- add_dials --+
    states --- compute_account_hours ----------------- add_hours --+
    timecard - compute_employee_hours ---------------------------- add_payroll

The two large inputs are aggregated before any join. The inner joins drop agents who have no sets
or are missing from a dialer export, and duplicate logins or names cause join fan-out. This is the
report's established behavior; ``dialtally.audits`` shows which agents are affected.

Every step takes a ``scope``: additional key columns, such as site and week, present in all its
inputs. Rows never join across scopes, so any number of reports can be computed in one plan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from dialtally.domain import calls, dialer, timecards
from dialtally.functions.names import display_name, listed_first_name
from dialtally.functions.numbers import percentage, ratio, round_half_even
from dialtally.functions.tiers import HOUSE_TIERS, Tier, snap_to_tiers, whole_hours
from dialtally.functions.times import (
    CALL_TIME_FORMATS,
    parse_duration_parts,
    parts_to_hours,
)
from dialtally.operators.aggregates import count_per_key, sum_per_key, total
from dialtally.operators.joins import (
    matching_pairs,
    pairs_and_leftovers,
    replace_from_lookup,
)
from dialtally.sources.tables import Tables

DayFilter = Callable[[Column], Column]

PRODUCTIVITY_COLUMNS = (
    "agent_name",
    "dials",
    "contacts",
    "sets",
    "sets_per_dial_pct",
    "sets_per_contact",
    "calling_hours",
    "whole_hours",
    "calling_hours_rounded",
    "sets_per_hour",
)
SCORECARD_COLUMNS = (*PRODUCTIVITY_COLUMNS, "paid_hours", "utilization_pct")


def count_sets(
    call_log: DataFrame,
    login_aliases: DataFrame,
    day_filter: DayFilter,
    scope: Sequence[str] = (),
    merge_aliases: bool = False,
    formats: Sequence[str] = CALL_TIME_FORMATS,
) -> DataFrame:
    """Return ``agent`` and ``sets`` for each login with a set on a day matching ``day_filter``.

    Every call log row counts, including duplicates and edits. Login aliases are resolved after
    counting, so an agent with two logins has two rows unless ``merge_aliases`` sums them.
    """
    attributed_calls = calls.get_attributed_calls(call_log, formats)
    sets = attributed_calls.where(col("is_set") & day_filter(col("call_day")))
    per_login = count_per_key(sets, [*scope, "login"], "sets")
    per_agent = calls.map_logins_to_agents(per_login, login_aliases)
    return (
        sum_per_key(per_agent, [*scope, "agent"], ["sets"])
        if merge_aliases
        else per_agent
    )


def add_contacts(
    sets: DataFrame, contact_counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each contact row's total to the set counts for its login."""
    contacts = contact_counts.select(
        *scope,
        dialer.account_agent(),
        dialer.outcome_total(contact_counts).alias("contacts"),
    )
    return matching_pairs(sets, contacts, [*scope, "agent"]).select(
        *contacts.columns, "sets"
    )


def add_dials(
    contacts: DataFrame, dial_counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each dial row's names and total, and compute sets per hundred dials and per contact."""
    dials = dial_counts.select(
        *scope,
        dialer.account_agent(),
        dialer.account_name(),
        "last_name",
        dialer.outcome_total(dial_counts).alias("dials"),
    )
    return matching_pairs(contacts, dials, [*scope, "agent"]).withColumns(
        {
            "sets_per_dial_pct": round_half_even(percentage("sets", "dials")),
            "sets_per_contact": round_half_even(ratio("sets", "contacts")),
        }
    )


def compute_state_hours(
    agent_states: DataFrame, states: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded hours per account, with one column named after each given state."""
    durations = dialer.drop_missing_accounts(agent_states).withColumns(
        {state: parse_duration_parts(col(state)) for state in states}
    )
    hours_aggs = [
        parts_to_hours(
            total(f"{state}.hours"),
            total(f"{state}.minutes"),
            total(f"{state}.seconds"),
        ).alias(state)
        for state in states
    ]
    return durations.groupBy(*scope, "email").agg(*hours_aggs)


def compute_account_hours(
    agent_states: DataFrame,
    scope: Sequence[str] = (),
    states: Sequence[str] = dialer.CALLING_STATES,
) -> DataFrame:
    """Return ``agent`` and ``calling_hours`` per dialer account, without filtering by date.

    Each state's hours are rounded to two decimal places before summing. The same login at two
    domains counts as two accounts and produces two rows.
    """
    calling_hours = sum(round_half_even(col(state)) for state in states)
    return compute_state_hours(agent_states, states, scope).select(
        *scope, dialer.account_agent(), calling_hours.alias("calling_hours")
    )


def add_hours(
    dials: DataFrame,
    hours: DataFrame,
    scope: Sequence[str] = (),
    tiers: Sequence[Tier] = HOUSE_TIERS,
) -> DataFrame:
    """Add actual and tier-rounded calling hours, and sets per tier-rounded hour."""
    calling_hours = col("calling_hours")
    return (
        matching_pairs(dials, hours, [*scope, "agent"])
        .withColumn("calling_hours", round_half_even(calling_hours))
        .withColumn("whole_hours", whole_hours(calling_hours))
        .withColumn("calling_hours_rounded", snap_to_tiers(calling_hours, tiers))
        .withColumn("sets_per_hour", ratio("sets", "calling_hours_rounded"))
        .select(*scope, *PRODUCTIVITY_COLUMNS)
    )


def compute_employee_hours(
    timecard_lines: DataFrame, nicknames: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``agent_name`` and ``paid_hours`` for each timecard total that follows a header.

    Each total is assigned to the nearest preceding header, so a block with no total cannot misalign
    other employees' hours. First names are normalized to the dialer's form using ``nicknames``.
    """
    return resolve_employee_names(
        timecards.get_employee_totals(timecard_lines), nicknames, scope
    )


def resolve_employee_names(
    totals: DataFrame, nicknames: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Like ``compute_employee_hours``, for totals that already have ``paid`` and ``employee``."""
    listed_name = col("employee.listed_name")
    with_names = totals.select(
        *scope, listed_name, listed_first_name(listed_name).alias("first_name"), "paid"
    )
    normalized = replace_from_lookup(
        with_names, "first_name", nicknames.select("nickname", "first_name")
    )
    return normalized.select(
        *scope,
        display_name(col("first_name"), col("listed_name")).alias("agent_name"),
        col("paid").alias("paid_hours"),
    )


def add_payroll(
    productivity: DataFrame, payroll: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join paid hours on display name and add utilization, the percentage of them spent calling.

    This is a full outer join: unmatched rows are kept, with nulls for the other side's metrics.
    """
    return (
        pairs_and_leftovers(productivity, payroll, [*scope, "agent_name"])
        .withColumns(
            {
                "sets_per_hour": round_half_even(col("sets_per_hour")),
                "utilization_pct": percentage("calling_hours", "paid_hours"),
            }
        )
        .select(*scope, *SCORECARD_COLUMNS)
    )


def build_scorecard_sides(
    tables: Tables,
    day_filter: DayFilter,
    scope: Sequence[str] = (),
    merge_aliases: bool = False,
    tiers: Sequence[Tier] = HOUSE_TIERS,
    formats: Sequence[str] = CALL_TIME_FORMATS,
) -> tuple[DataFrame, DataFrame]:
    """Return the dialer and payroll DataFrames that ``build_scorecard`` joins on agent name."""
    aliases = tables.login_aliases
    sets = count_sets(
        tables.call_log, aliases, day_filter, scope, merge_aliases, formats
    )
    contacts = add_contacts(sets, tables.contact_counts, scope)
    dials = add_dials(contacts, tables.dial_counts, scope)
    productivity = add_hours(
        dials, compute_account_hours(tables.agent_states, scope), scope, tiers
    )
    return productivity, compute_employee_hours(
        tables.timecard_lines, tables.nicknames, scope
    )


def build_scorecard(
    tables: Tables,
    day_filter: DayFilter,
    scope: Sequence[str] = (),
    merge_aliases: bool = False,
    tiers: Sequence[Tier] = HOUSE_TIERS,
    formats: Sequence[str] = CALL_TIME_FORMATS,
) -> DataFrame:
    """Build the full scorecard, unsorted.

    ``day_filter``, usually ``Period.contains``, applies only to calls. The dialer and payroll
    exports are assumed to cover the same period. ``formats`` lists the accepted call timestamp
    formats.
    """
    join_inputs = build_scorecard_sides(
        tables, day_filter, scope, merge_aliases, tiers, formats
    )
    return add_payroll(*join_inputs, scope)


def leaderboard_order() -> list[Column]:
    """Return the sort order: sets descending, then name and utilization ascending, nulls last.

    The remaining columns act as tie-breakers so that the order is deterministic.
    """
    primary_cols = ("sets", "agent_name", "utilization_pct")
    ascending_cols = [
        *primary_cols[1:],
        *(name for name in SCORECARD_COLUMNS if name not in primary_cols),
    ]
    return [desc_nulls_last("sets"), *map(asc_nulls_last, ascending_cols)]
