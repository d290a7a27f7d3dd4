"""Period totals per agent, agent rankings and team comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)

from dialtally.domain import dialer
from dialtally.functions.numbers import ratio
from dialtally.functions.times import week_start
from dialtally.operators import ranking
from dialtally.operators.aggregates import (
    array_total,
    union_by_name,
    total,
    sum_columns,
)
from dialtally.operators.joins import lookup_join
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans.activity import sets_per_hour
from dialtally.plans.scorecard import count_sets
from dialtally.sources.exports import STATE_COLUMNS
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

ALL_TEAMS_LABEL = "(all)"
FUNNEL_COLUMNS = ("dials", "contacts", "sets", "calling_seconds")


def compute_period_totals(tables: Tables, period: Period) -> DataFrame:
    """Return one row per agent found in any source, with the agent's team and totals.

    Unlike the scorecard, this never drops or duplicates agents: a missing source counts as 0.
    """
    agent = dialer.account_agent()
    dials = dialer.drop_missing_accounts(tables.dial_counts)
    contacts = dialer.drop_missing_accounts(tables.contact_counts)
    states = dialer.with_calling_seconds(
        dialer.drop_missing_accounts(tables.agent_states)
    )
    return (
        union_by_name(
            count_sets(tables.call_log, tables.login_aliases, period.contains),
            dials.select(
                agent, "agent_group", dialer.outcome_total(dials).alias("dials")
            ),
            contacts.select(agent, dialer.outcome_total(contacts).alias("contacts")),
            states.select(agent, "calling_seconds"),
        )
        .groupBy("agent")
        .agg(dialer.team(F.max("agent_group")), *sum_columns(*FUNNEL_COLUMNS))
        .select("*", sets_per_hour())
    )


def build_funnel_rollup(period_totals: DataFrame) -> DataFrame:
    """Roll up period totals into a funnel of dials, contacts and sets, per team and overall."""
    teams = period_totals.groupBy("team").agg(
        count("*").alias("agents"), *sum_columns(*FUNNEL_COLUMNS)
    )
    overall = teams.agg(
        lit(ALL_TEAMS_LABEL).alias("team"), *sum_columns("agents", *FUNNEL_COLUMNS)
    )
    return union_by_name(
        teams.select(lit("team").alias("rollup_level"), "*"),
        overall.select(lit("all").alias("rollup_level"), "*"),
    ).select(
        "*",
        ratio("contacts", "dials").alias("contacts_per_dial"),
        ratio("sets", "contacts").alias("sets_per_contact"),
        sets_per_hour(),
    )


def get_top_setters(period_totals: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each team's ``top_n`` agents by sets, including ties."""
    setters = materialize(
        period_totals.where(col("sets") > 0).select("team", "agent", "sets")
    )
    top_ranks = ranking.rank_by_count(setters, ["team"], "sets").where(
        col("place") <= top_n
    )
    return setters.join(top_ranks, ["team", "sets"]).select(
        "team",
        "agent",
        "place",
        "sets",
        ratio("sets", "group_total").alias("team_share"),
    )


def compute_percentile_ranks(period_totals: DataFrame) -> DataFrame:
    """Compute each agent's percentile rank by sets per hour, overall and within the team."""
    rate_col = "sets_per_hour"
    agent_rates = materialize(
        period_totals.where(col("calling_seconds") > 0).select(
            "agent", "team", rate_col
        )
    )
    # Duplicate each row to compute both rankings in one pass; a null team is the overall group.
    exploded = agent_rates.withColumn("team", explode(array("team", lit(None))))
    peers = exploded.select(struct("team").alias("peers"), rate_col)
    distribution = materialize(
        ranking.compute_value_distribution(peers, ["peers"], rate_col)
    )
    ranks = distribution.withColumn("team", col("peers.team"))
    overall_ranks = ranks.where("team IS NULL").select(
        rate_col, ranking.percent_rank().alias("overall_percentile")
    )
    team_ranks = ranks.select(
        "team", rate_col, ranking.percent_rank().alias("team_percentile")
    )
    ranked = lookup_join(agent_rates, overall_ranks, [rate_col])
    ranked = lookup_join(ranked, team_ranks, ["team", rate_col], origin=agent_rates)
    medians = ranking.compute_medians(ranks, ["team"], rate_col, "team_median")
    return lookup_join(ranked, medians, ["team"], origin=agent_rates).select(
        *agent_rates.columns, "overall_percentile", "team_percentile", "team_median"
    )


def compute_team_outcome_shares(dial_counts: DataFrame) -> DataFrame:
    """Compute each outcome's share of dials, per team and overall.

    A team's outcomes without a positive sum are omitted and contribute to neither share.
    """
    outcome_cols = dialer.outcome_columns(dial_counts)
    outcomes = arrays_zip(dialer.outcome_names(outcome_cols).alias("outcome"), "calls")
    teams = (
        dial_counts.groupBy(dialer.team())
        .agg(
            dialer.aggregate_per_outcome("greatest(sum({}), 0)", outcome_cols).alias(
                "calls"
            )
        )
        .withColumn("team_calls", array_total("calls"))
        .select("team", "team_calls", inline(outcomes))
        .where(col("calls") > 0)
    )
    # Safe to broadcast: one row per outcome column, regardless of the number of accounts.
    overall = (
        teams.groupBy("outcome")
        .agg(F.sum("calls").alias("outcome_calls"))
        .agg(
            F.sum("outcome_calls").alias("all_calls"),
            collect_list(struct("outcome", "outcome_calls")).alias("outcomes"),
        )
        .select("all_calls", inline("outcomes"))
    )
    return teams.join(broadcast(overall), "outcome").select(
        "team",
        "outcome",
        "calls",
        ratio("calls", "team_calls").alias("team_share"),
        ratio("outcome_calls", "all_calls").alias("overall_share"),
    )


def compute_weekly_state_shares(agent_states: DataFrame) -> DataFrame:
    """Compute each state's share of logged-in time per team and week.

    Uses the latest export for each day. ``occupancy`` is handling time (on call plus after-call
    work) divided by the sum of handling and ready time.
    """
    seconds_cols = [dialer.seconds_column(state) for state in STATE_COLUMNS]
    parsed = dialer.with_seconds(
        dialer.get_valid_account_days(agent_states), STATE_COLUMNS
    )
    account_days = dialer.latest_days(parsed, ["agent_group", *seconds_cols])
    state_totals = {
        state: total(name) for state, name in zip(STATE_COLUMNS, seconds_cols)
    }
    handling_seconds = state_totals["on_call"] + state_totals["after_call_work"]
    return account_days.groupBy(
        dialer.team(), week_start(col("work_day")).alias("week_start")
    ).agg(
        count_distinct("email").alias("accounts"),
        state_totals["logged_in"].alias("logged_in_seconds"),
        *(
            ratio(state_totals[state], state_totals["logged_in"]).alias(
                f"{state}_share"
            )
            for state in dialer.ACTIVITY_STATES
        ),
        ratio(handling_seconds, handling_seconds + state_totals["ready"]).alias(
            "occupancy"
        ),
    )


def agent_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return period totals per agent, including agents excluded from the scorecard."""
    return compute_period_totals(Tables.in_folder(spark, data_dir), period)


def team_funnel_rollup(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the dials-to-sets funnel for each team and for the whole call center."""
    return build_funnel_rollup(agent_totals(spark, data_dir, period))


def team_leaderboard(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each team's top three agents by sets, with their share of the team's sets."""
    return get_top_setters(agent_totals(spark, data_dir, period))


def agent_percentile_ranks(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each agent's overall and team percentile ranks by sets per calling hour."""
    return compute_percentile_ranks(agent_totals(spark, data_dir, period))


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's distribution of dial outcomes with the overall distribution."""
    return compute_team_outcome_shares(Tables.in_folder(spark, data_dir).dial_counts)


def state_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly breakdown of each team's logged-in time by dialer state."""
    return compute_weekly_state_shares(Tables.in_folder(spark, data_dir).agent_states)
