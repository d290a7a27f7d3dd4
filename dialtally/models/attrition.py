"""Predict agent attrition from attendance and time spent in each state.

An account is active at a cut-off date if it worked in the seven days ending on that date. It is
labelled as having left if it has no work days from day 8 to day 14 after the cut-off.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from dialtally.domain import dialer
from dialtally.functions.numbers import ratio
from dialtally.functions.times import SECONDS_PER_HOUR
from dialtally.models import logistic
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import read_table

CUT_OFF = date(2024, 3, 10)
HORIZON_DAYS = 14
# Imputed values for accounts with no parseable durations, and a cap for forgotten logouts.
TYPICAL_SHIFT_HOURS = 7.5
TYPICAL_AWAY_SHARE = 0.08
MAX_SHIFT_HOURS = 10.0


def build_account_snapshots(
    agent_states: DataFrame, cut_offs: Sequence[date]
) -> DataFrame:
    """Return the label (``has_left``) and features (``signs``) per cut-off and active account.

    Features cover the two weeks ending on the cut-off.
    """
    parsed_days = dialer.with_seconds(
        dialer.get_valid_account_days(agent_states), ["logged_in", "not_ready"]
    )
    account_days = dialer.latest_days(
        parsed_days, ["logged_in_seconds", "not_ready_seconds"]
    )
    offset = col("offset")
    this_week = offset.between(-6, 0)
    last_week = offset.between(-13, -7)

    def clip_upper(value: Column, upper_bound: float) -> Column:
        return when(value > upper_bound, upper_bound).otherwise(value)

    def compute_mean_and_delta(value: Column, default: float) -> list[Column]:
        current, previous = (avg(when(week, value)) for week in (this_week, last_week))
        return [coalesce(current, lit(default)), zeroifnull(current - previous)]

    shift_hours = clip_upper(
        col("logged_in_seconds") / SECONDS_PER_HOUR, MAX_SHIFT_HOURS
    )
    away_share = clip_upper(ratio("not_ready_seconds", "logged_in_seconds"), 1.0)
    features = array(
        count_if(this_week),
        greatest(count_if(last_week) - count_if(this_week), lit(0)),
        -F.max(when(this_week, offset)),
        *compute_mean_and_delta(shift_hours, TYPICAL_SHIFT_HOURS),
        *compute_mean_and_delta(away_share, TYPICAL_AWAY_SHARE),
    )
    return (
        account_days.withColumn("cut_off", explode(lit(list(cut_offs))))
        .withColumn("offset", datediff("work_day", "cut_off"))
        .where(offset.between(-13, HORIZON_DAYS))
        .groupBy("email", "cut_off")
        .agg(
            bool_or(this_week).alias("is_active"),
            features.alias("signs"),
            bool_and(offset <= HORIZON_DAYS - 7).alias("has_left"),
        )
        .where("is_active")
        .drop("is_active")
    )


def attrition_risk(
    agent_states: DataFrame, cut_off: date = CUT_OFF, training_weeks: int = 4
) -> DataFrame:
    """Return ``email``, ``risk`` and ``has_left`` for the accounts active at ``cut_off``.

    The model is trained on weekly cut-offs whose labels were known by ``cut_off``, so no future
    data leaks into the scores. ``has_left`` is valid only once two more weeks have been exported.
    """
    last_training_cut_off = cut_off - timedelta(days=HORIZON_DAYS)
    training_cut_offs = [
        last_training_cut_off - timedelta(weeks=weeks)
        for weeks in range(training_weeks)
    ]
    snapshots = materialize(
        build_account_snapshots(agent_states, [cut_off, *training_cut_offs])
    )
    is_current = col("cut_off") == cut_off
    training_data = (
        snapshots.where(~is_current)
        .groupBy("signs")
        .agg(*logistic.outcome_counts("has_left"))
    )
    with_log_odds = logistic.fit_log_odds(
        training_data,
        lambda df: df.withColumn("features", array_to_vector("signs")),
        penalty=0.01,
    )
    return with_log_odds(snapshots.where(is_current)).select(
        "email", logistic.probability(col("log_odds")).alias("risk"), "has_left"
    )


def agent_attrition_risk(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUT_OFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict attrition risk for active agents and report evaluation metrics."""
    scored = attrition_risk(read_table(spark, data_dir, "agent_states"), cut_off)
    return logistic.publish_with_metrics(
        scored, "has_left", "risk", "attrition_risk", output_dir
    )
