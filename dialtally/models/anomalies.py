"""Detect outlier days and anomalous agents. Results are audit leads, not confirmed findings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    max_by,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from dialtally.audits.payroll import classify_name_matches
from dialtally.domain import dialer
from dialtally.functions.numbers import ratio
from dialtally.functions.times import SECONDS_PER_HOUR
from dialtally.operators.aggregates import array_total, union_by_name, sum_columns
from dialtally.operators.joins import lookup_join
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans.scorecard import count_sets
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def find_outlier_days(
    agent_states: DataFrame, min_days: int = 10, threshold: float = 5.0
) -> DataFrame:
    """Return days whose calling time is more than ``threshold`` MADs from the account's median.

    Only each day's latest export is used, so an account's window has one row per calendar day.
    Accounts with fewer than ``min_days`` days or a median absolute deviation (MAD) of zero are
    skipped.
    """
    account_days = dialer.with_calling_seconds(
        dialer.get_valid_account_days(agent_states)
    )
    account_window = Window.partitionBy("email")
    deviation = col("calling_seconds") - col("median_seconds")
    mad = col("mad_seconds")
    return (
        dialer.latest_days(account_days, ["calling_seconds"])
        .withColumns(
            {
                "days": count("*").over(account_window),
                "median_seconds": F.median("calling_seconds").over(account_window),
            }
        )
        .withColumn("mad_seconds", F.median(F.abs(deviation)).over(account_window))
        .where(
            (col("days") >= min_days) & (mad > 0) & (F.abs(deviation) > threshold * mad)
        )
        .withColumn("score", ratio(deviation, mad))
        .drop("exported_at", "days")
    )


def _measure(value: Column, sampling_variance: Column) -> Column:
    """Build a struct of a measure's ``value`` and its sampling variance, ``noise``."""
    return struct(value.alias("value"), sampling_variance.alias("noise"))


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    measure = _measure(log(numerator / denominator), 1 / numerator + 1 / denominator)
    return when((numerator > 0) & (denominator > 0), measure)


def _mean_outcome_shares(dial_counts: DataFrame, columns: list[str]) -> list[float]:
    """Return each outcome's mean per-row share of dials, so high-volume logins do not dominate."""
    rows_with_dials = dial_counts.withColumn(
        "dials", dialer.outcome_total(dial_counts)
    ).where("dials > 0")
    shares_ppm = dialer.aggregate_per_outcome(
        "sum(1e6 * greatest({}, 0) / dials)", columns
    )
    share_totals = rows_with_dials.agg(shares_ppm, count("*")).first()[0]
    return [share / (sum(share_totals) or 1) for share in share_totals]


def _hellinger_distance(baseline_shares: list[float]) -> Column:
    """Return the Hellinger distance (0 to 1) between an agent's ``outcomes`` and the baseline."""
    overlaps = zip_with(
        "outcomes",
        lit(baseline_shares).cast("array<double>"),
        lambda calls, share: sqrt(greatest(calls, lit(0)) / col("dials") * share),
    )
    overlap = aggregate(overlaps, lit(0.0), lambda acc, x: acc + x)
    # Expected squared distance for n dials sampled from a baseline distribution with k outcomes.
    sampling_bias = sum(share > 0 for share in baseline_shares) / (8 * col("dials"))
    distance = sqrt(greatest(1 - overlap - sampling_bias, lit(0.0)))
    return when(col("dials") > 0, _measure(distance, 1 / (4 * col("dials"))))


def compute_behaviour_measures(tables: Tables, period: Period) -> DataFrame:
    """Return one row per agent with the claimed ``sets`` and a map of behaviour ``measures``.

    A measure is null if any of its inputs is missing or zero. That indicates a data quality issue,
    which the audits report, rather than agent behaviour. Paid hours are used only where the
    display name is unambiguous.
    """
    columns = dialer.outcome_columns(tables.dial_counts)
    outcomes = dialer.aggregate_per_outcome("sum({})", columns).alias("outcomes")
    agent = dialer.account_agent()
    dial_totals = (
        dialer.drop_missing_accounts(tables.dial_counts)
        .groupBy(agent)
        .agg(outcomes, F.max(dialer.account_name()).alias("agent_name"))
        .withColumn("dials", array_total("outcomes"))
    )
    payroll = (
        classify_name_matches(tables)
        .where("match_status = 'matched'")
        .select("agent_name", "paid_hours")
    )
    contact_counts = dialer.drop_missing_accounts(tables.contact_counts)
    duration_columns = ["logged_in_seconds", "not_ready_seconds", "calling_seconds"]
    account_days = dialer.with_calling_seconds(
        dialer.with_seconds(
            dialer.get_valid_account_days(tables.agent_states),
            ["logged_in", "not_ready"],
        )
    )
    metric_columns = ["sets", "dials", "contacts", "paid_hours", *duration_columns]
    agent_totals = (
        union_by_name(
            count_sets(tables.call_log, tables.login_aliases, period.contains),
            lookup_join(dial_totals, payroll, ["agent_name"]),
            contact_counts.select(
                agent, dialer.outcome_total(contact_counts).alias("contacts")
            ),
            dialer.latest_days(account_days, duration_columns).select(
                agent, *duration_columns
            ),
        )
        .groupBy("agent")
        .agg(
            *sum_columns("sets"),
            F.max("outcomes").alias("outcomes"),
            *(F.sum(name).alias(name) for name in metric_columns[1:]),
        )
    )
    sets, dials, contacts, paid_hours = map(col, metric_columns[:4])
    logged_in, not_ready, calling = (
        col(name) / SECONDS_PER_HOUR for name in duration_columns
    )
    measures = {
        "sets_per_contact": _log_ratio(sets, contacts),
        "sets_per_calling_hour": _log_ratio(sets, calling),
        "contacts_per_dial": _log_ratio(contacts, dials),
        "dials_per_calling_hour": _log_ratio(dials, calling),
        "not_ready_per_logged_in_hour": _log_ratio(not_ready, logged_in),
        "calling_per_paid_hour": _log_ratio(calling, paid_hours),
        "outcome_mix": _hellinger_distance(
            _mean_outcome_shares(tables.dial_counts, columns)
        ),
    }
    measure_map = map_from_arrays(lit(list(measures)), array(*measures.values()))
    return agent_totals.select("agent", "sets", measure_map.alias("measures"))


def compute_anomaly_scores(
    agent_measures: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute each agent's anomaly score and most anomalous behaviour measure.

    A measure's deviation is a robust z-score based on the median and IQR, so outliers do not
    inflate the scale. Sampling variance does widen the scale for agents with little data.
    ``anomaly_score`` is the root mean square of an agent's deviations, and ``flagged`` is true if
    any absolute deviation exceeds ``threshold``.
    """
    per_measure = agent_measures.select(
        "agent", "sets", explode("measures").alias("measure", "reading")
    )
    values = materialize(per_measure.select("agent", "sets", "measure", "reading.*"))
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles")
    # Safe to broadcast: one row per measure, regardless of the number of agents.
    baselines = broadcast(values.groupBy("measure").agg(quartiles))
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    scale = sqrt(((q3 - q1) / _NORMAL_IQR) ** 2 + col("noise"))
    deviation = col("deviation")
    sort_key = when(deviation.isNotNull(), struct(F.abs(deviation), "measure"))
    return (
        values.join(baselines, "measure")
        .withColumn("deviation", (col("value") - median) / scale)
        .groupBy("agent", "sets")
        .agg(
            count(deviation).alias("measures_compared"),
            zeroifnull(sqrt(avg(deviation * deviation))).alias("anomaly_score"),
            max_by("measure", sort_key).alias("oddest_measure"),
            max_by(deviation, sort_key).alias("oddest_deviation"),
            (count_if(F.abs(deviation) > threshold) > 0).alias("flagged"),
        )
    )


def agent_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that are outliers against an account's own baseline, such as forgotten logouts."""
    return find_outlier_days(Tables.in_folder(spark, data_dir).agent_states)


def suspicious_agent_patterns(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Score agents by how far they deviate from their peers in outcomes, hours and claimed sets."""
    return compute_anomaly_scores(
        compute_behaviour_measures(Tables.in_folder(spark, data_dir), period)
    )
