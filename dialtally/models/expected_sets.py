"""Estimate each agent's expected sets from activity, and confidence intervals for sets per hour."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    exp,
    least,
    lit,
    log,
    pandas_udf,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from dialtally.functions.times import SECONDS_PER_HOUR
from dialtally.operators.aggregates import sum_columns
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans.activity import build_daily_activity, sets_per_hour
from dialtally.plans.teams import FUNNEL_COLUMNS, compute_period_totals
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

# Eigenvalues of the log-feature covariance matrix below this are treated as rounding error.
_MIN_VARIANCE = 1e-12


def fit_expected_sets(period_totals: DataFrame) -> DataFrame:
    """Fit a log-linear least-squares model and return each agent's ``expected_sets`` and ``lift``.

    Log sets are regressed on log dials, log contacts and log calling hours, using agents for whom
    all four totals are positive. Spark aggregates the data to means and covariances; solving with
    the pseudo-inverse keeps the fitted values correct even for collinear features.
    """
    active_agents = materialize(
        period_totals.where(least(*FUNNEL_COLUMNS) > 0).select("agent", *FUNNEL_COLUMNS)
    )
    features = [
        log("dials"),
        log("contacts"),
        log(col("calling_seconds") / SECONDS_PER_HOUR),
    ]
    variables = [*features, log("sets")]
    covariances = array(
        *(array(*(covar_pop(x, y) for y in variables)) for x in features)
    )
    count, means, cov_matrix = active_agents.agg(
        F.count("*"), array(*map(avg, variables)), covariances
    ).first()
    fitted = lit(0.0)
    if count:
        slopes = _solve_least_squares(np.array(cov_matrix))
        effects = [
            (x - mean) * slope for x, mean, slope in zip(features, means, slopes)
        ]
        fitted = sum(effects) + means[-1]
    return active_agents.select(
        "agent", "sets", exp(fitted).alias("expected_sets")
    ).withColumn("lift", col("sets") / col("expected_sets"))


def _solve_least_squares(covariances: np.ndarray) -> list[float]:
    """Solve for the slopes from feature covariances, with target covariances in the last column."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariances[:, :-1])
    has_variance = eigenvalues > _MIN_VARIANCE
    basis = eigenvectors[:, has_variance]
    return (basis @ (basis.T @ covariances[:, -1] / eigenvalues[has_variance])).tolist()


def bootstrap_rate_intervals(
    daily_activity: DataFrame, min_days: int = 10, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each agent's sets per calling hour.

    An agent has at most one row per calendar day, so the days fit in an array. NumPy resamples it
    within the task using a per-agent seed, so results do not depend on partitioning.
    """

    @pandas_udf("rate_low double, rate_high double")
    def bootstrap_interval(
        seeds: pd.Series, sets: pd.Series, seconds: pd.Series
    ) -> pd.DataFrame:
        bounds = np.empty((len(seeds), 2))
        for row, (row_seed, daily_sets, daily_seconds) in enumerate(
            zip(seeds, sets, seconds)
        ):
            n_days = len(daily_sets)
            sample_indices = np.random.default_rng(row_seed).integers(
                n_days, size=(n_days, resamples)
            )
            rates = (
                daily_sets[sample_indices].sum(axis=0)
                * SECONDS_PER_HOUR
                / daily_seconds[sample_indices].sum(axis=0)
            )
            bounds[row] = np.sort(rates)[[resamples // 40, -1 - resamples // 40]]
        return pd.DataFrame(bounds, columns=["rate_low", "rate_high"])

    days = sort_array(collect_list(struct("sets", "calling_seconds"))).alias("days")
    agent_seed = shiftrightunsigned(xxhash64(lit(seed), "agent"), 1)
    return (
        daily_activity.where(col("calling_seconds") > 0)
        .groupBy("agent")
        .agg(
            F.count("*").alias("active_days"),
            *sum_columns("sets", "calling_seconds"),
            days
        )
        .where(col("active_days") >= min_days)
        .withColumn(
            "interval",
            bootstrap_interval(agent_seed, "days.sets", "days.calling_seconds"),
        )
        .select("agent", "active_days", sets_per_hour(), "interval.*")
    )


def expected_sets_model(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each agent's sets with the number expected from dials, contacts and calling hours."""
    return fit_expected_sets(
        compute_period_totals(Tables.in_folder(spark, data_dir), period)
    )


def sets_per_hour_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a confidence interval for each agent's rate, to separate performance from noise."""
    return bootstrap_rate_intervals(
        build_daily_activity(Tables.in_folder(spark, data_dir))
    )
