"""Data quality checks for dialer crosstabs and state times, and their effect on the scorecard."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
)

from dialtally.domain import dialer
from dialtally.functions.numbers import round_half_even
from dialtally.functions.tiers import (
    HOUSE_TIERS,
    Tier,
    snap_to_tiers,
    tier_start,
    tier_step,
)
from dialtally.functions.times import SECONDS_PER_DAY
from dialtally.operators.aggregates import row_total, union_by_name, sum_columns
from dialtally.operators.columns import quoted, with_column_evaluated_once
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans.scorecard import compute_account_hours, count_sets
from dialtally.sources.exports import STATE_COLUMNS
from dialtally.sources.reports import publish
from dialtally.sources.scratch import materialize, resolve_output_path
from dialtally.sources.tables import CROSSTABS, Tables, read_table


def summarize_outcome_usage(crosstab: DataFrame) -> DataFrame:
    """Return each outcome column's non-null count, total calls and ``kept`` (non-empty) flag."""
    columns = dialer.outcome_columns(crosstab)
    usage_arrays = crosstab.groupBy().agg(
        lit(columns).cast("array<string>").alias("column_name"),
        dialer.aggregate_per_outcome("count({})", columns).alias("filled_rows"),
        dialer.aggregate_per_outcome("sum({})", columns).alias("calls"),
    )
    usage = usage_arrays.select(inline(arrays_zip(*usage_arrays.columns)))
    return usage.withColumn("kept", col("filled_rows") > 0)


def find_outcome_mismatches(
    dial_counts: DataFrame, contact_counts: DataFrame
) -> DataFrame:
    """Return accounts and outcomes whose dial and contact counts differ, treating null as 0."""
    dial_outcomes = set(dialer.outcome_columns(dial_counts))
    shared_outcomes = [
        name for name in dialer.outcome_columns(contact_counts) if name in dial_outcomes
    ]
    combined = union_by_name(
        dial_counts.select(
            "email", lit(True).alias("is_dial"), *map(quoted, shared_outcomes)
        ),
        contact_counts.select(
            "email", lit(False).alias("is_dial"), *map(quoted, shared_outcomes)
        ),
    )
    account_totals = (
        dialer.drop_missing_accounts(combined)
        .groupBy("email")
        .agg(
            dialer.aggregate_per_outcome(
                "sum({}) FILTER (WHERE is_dial)", shared_outcomes
            ).alias("dial_calls"),
            dialer.aggregate_per_outcome(
                "sum({}) FILTER (WHERE NOT is_dial)", shared_outcomes
            ).alias("contact_calls"),
            (bool_or("is_dial") & ~bool_and("is_dial")).alias("in_both"),
        )
        .withColumn("outcome", dialer.outcome_names(shared_outcomes))
    )
    comparison_columns = ["outcome", "dial_calls", "contact_calls"]
    difference = col("contact_calls") - col("dial_calls")
    return (
        account_totals.select(
            "email", "in_both", inline(arrays_zip(*comparison_columns))
        )
        .where(difference != 0)
        .select("email", *comparison_columns, difference.alias("difference"), "in_both")
    )


def find_invalid_state_days(
    agent_states: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return daily state records with malformed, missing, impossible or inconsistent durations."""
    logged_in = col("figures.logged_in_seconds")
    metrics = struct(
        "logged_in_seconds",
        row_total(
            [dialer.seconds_column(state) for state in dialer.ACTIVITY_STATES]
        ).alias("state_seconds"),
        dialer.has_invalid_duration(STATE_COLUMNS).alias("is_malformed"),
    )
    problem = (
        when(col("figures.is_malformed"), "bad_duration")
        .when(logged_in.isNull(), "no_login")
        .when(logged_in > SECONDS_PER_DAY, "over_a_day")
        .when(
            F.abs(logged_in - col("figures.state_seconds")) > tolerance_seconds,
            "unbalanced",
        )
    )
    account_days = dialer.with_seconds(
        dialer.get_valid_account_days(agent_states), STATE_COLUMNS
    )
    return (
        with_column_evaluated_once(account_days, "figures", metrics)
        .withColumn("problem", problem)
        .where(col("problem").isNotNull())
        .select(
            "email",
            "work_day",
            "exported_at",
            logged_in,
            "figures.state_seconds",
            "problem",
        )
        .distinct()
    )


def compute_source_coverage(tables: Tables, period: Period) -> DataFrame:
    """Count each login's rows per source and the resulting row count after the scorecard joins."""
    agent, one = dialer.account_agent(), lit(1)
    sets = count_sets(tables.call_log, tables.login_aliases, period.contains)
    accounts = (
        dialer.drop_missing_accounts(tables.agent_states).select("email").distinct()
    )
    count_columns = ("set_rows", "dial_rows", "contact_rows", "state_accounts")
    report_rows = col("report_rows")
    coverage = when(report_rows == 0, "dropped").when(report_rows == 1, "once")
    return (
        union_by_name(
            sets.withColumn("set_rows", one),
            dialer.drop_missing_accounts(tables.dial_counts).select(
                agent, one.alias("dial_rows")
            ),
            dialer.drop_missing_accounts(tables.contact_counts).select(
                agent, one.alias("contact_rows")
            ),
            accounts.select(agent, one.alias("state_accounts")),
        )
        .groupBy("agent")
        .agg(*sum_columns("sets", *count_columns))
        .withColumn("report_rows", math.prod(map(col, count_columns)))
        .withColumn("coverage", coverage.otherwise("multiplied"))
    )


def compare_tier_rounding(
    hours: DataFrame, tiers: Sequence[Tier] = HOUSE_TIERS
) -> DataFrame:
    """Sum actual, tier-rounded and nearest-quarter-hour calling hours for each tier."""
    actual_hours = col("calling_hours")
    tier_hours = snap_to_tiers(actual_hours, tiers)
    nearest_hours = rint(actual_hours * 4) / 4
    return (
        hours.withColumn("calling_hours", round_half_even(actual_hours))
        .groupBy(
            tier_start(actual_hours, tiers).alias("tier_start"),
            tier_step(actual_hours, tiers).alias("tier_step"),
        )
        .agg(
            count("*").alias("accounts"),
            F.sum(actual_hours).alias("actual_hours"),
            F.sum(tier_hours).alias("tier_hours"),
            F.sum(nearest_hours).alias("nearest_hours"),
            count_if(tier_hours < nearest_hours).alias("accounts_short"),
        )
    )


def drop_empty_outcome_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both crosstabs without all-null outcome columns and return per-column usage."""
    crosstabs = {name: read_table(spark, data_dir, name) for name in CROSSTABS}
    usage_dfs = [
        summarize_outcome_usage(crosstab).select(lit(name).alias("table_name"), "*")
        for name, crosstab in crosstabs.items()
    ]
    usage = materialize(union_by_name(*usage_dfs))
    unused = usage.where(~col("kept")).collect()
    for name, crosstab in crosstabs.items():
        pruned = crosstab.drop(
            *(row.column_name for row in unused if row.table_name == name)
        )
        publish(pruned, resolve_output_path(spark, output_dir, f"used_{name}"))
    return usage


def contact_dial_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose counts differ between the contact and dial exports."""
    tables = Tables.in_folder(spark, data_dir)
    return find_outcome_mismatches(tables.dial_counts, tables.contact_counts)


def state_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily dialer records with invalid state times."""
    return find_invalid_state_days(read_table(spark, data_dir, "agent_states"))


def agent_source_coverage(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Show which logins the scorecard joins drop or duplicate, and which source is the cause."""
    return compute_source_coverage(Tables.in_folder(spark, data_dir), period)


def tier_rounding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default tier rounding with rounding to the nearest quarter hour."""
    return compare_tier_rounding(
        compute_account_hours(read_table(spark, data_dir, "agent_states"))
    )
