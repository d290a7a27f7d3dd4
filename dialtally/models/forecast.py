"""Forecast each team's daily sets for the next week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    when,
    zeroifnull,
)

from dialtally.domain import calls, dialer
from dialtally.operators.aggregates import total, sum_columns
from dialtally.period import Period
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

HISTORY = Period(date(2024, 2, 5), date(2024, 3, 24))
# Per-week decay factors: staffing changes quickly, weekly seasonality slowly.
LEVEL_DECAY = 0.5
SEASONALITY_DECAY = 0.85
# Prior weight, in sets, for shrinking a team's seasonality towards that of the whole call center.
SEASONALITY_PRIOR_SETS = 30.0


def count_team_daily_sets(tables: Tables, period: Period) -> DataFrame:
    """Count ``sets`` per ``team`` and ``call_day`` in a period, omitting days with no sets."""
    set_calls = calls.get_attributed_calls(tables.call_log).where(
        col("is_set") & period.contains(col("call_day"))
    )
    agent_teams = tables.dial_counts.groupBy(dialer.account_agent()).agg(
        F.max("agent_group").alias("agent_group")
    )
    return (
        calls.count_calls_by_agent(set_calls, tables.login_aliases, ["call_day"])
        .join(agent_teams, "agent", "left")
        .groupBy(dialer.team(), "call_day")
        .agg(*sum_columns("sets"))
    )


def forecast_week(daily_sets: DataFrame, history: Period) -> DataFrame:
    """Forecast the seven days after ``history`` for each team with a set in that period.

    The forecast is the team's weekly level (an exponentially weighted mean of weekly totals) times
    the weekday's seasonal share. Days after the history are used only for ``actual_sets``.
    """
    daily_sets = materialize(daily_sets)
    days_back = datediff(lit(history.end), "call_day")
    is_history = history.contains(col("call_day"))

    def sum_weighted_sets(decay: float) -> Column:
        weight = F.pow(lit(decay), floor(days_back / 7))
        return total(when(is_history, col("sets") * weight))

    # Offset 0 is the first forecast day; historical days map to the offset of the same weekday.
    weekday_totals = daily_sets.groupBy(
        "team", pmod(-days_back - 1, lit(7)).alias("ahead")
    ).agg(
        sum_weighted_sets(LEVEL_DECAY).alias("level"),
        sum_weighted_sets(SEASONALITY_DECAY).alias("rhythm"),
        total(when(days_back.between(-7, -1), col("sets"))).alias("actual_sets"),
    )
    global_totals = dict(weekday_totals.groupBy("ahead").agg(F.sum("rhythm")).collect())
    global_shares = [
        global_totals.get(offset, 0.0) / (sum(global_totals.values()) or 1.0)
        for offset in range(7)
    ]
    history_days = (history.end - history.start).days + 1
    effective_weeks = sum(LEVEL_DECAY ** (lag // 7) for lag in range(history_days)) / 7

    team_window = Window.partitionBy("team")
    level = F.sum("level").over(team_window) / effective_weeks
    prior_sets = SEASONALITY_PRIOR_SETS * get(lit(global_shares), col("ahead"))
    share = (zeroifnull("rhythm") + prior_sets) / (
        F.sum("rhythm").over(team_window) + SEASONALITY_PRIOR_SETS
    )
    return (
        daily_sets.where(is_history)
        .select("team")
        .distinct()
        .withColumn("ahead", explode(lit(list(range(7)))))
        .join(weekday_totals, ["team", "ahead"], "left")
        .select(
            "team",
            date_add(lit(history.end), col("ahead") + 1).alias("forecast_day"),
            (level * share).alias("forecast_sets"),
            zeroifnull("actual_sets").alias("actual_sets"),
        )
    )


def team_sets_forecast(
    spark: SparkSession, data_dir: str, history: Period = HISTORY
) -> DataFrame:
    """Return each team's forecast and actual sets for the week after ``history``."""
    extended_period = Period(history.start, history.end + timedelta(days=7))
    daily_sets = count_team_daily_sets(
        Tables.in_folder(spark, data_dir), extended_period
    )
    return forecast_week(daily_sets, history)
