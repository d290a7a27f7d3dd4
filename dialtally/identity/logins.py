"""Resolve login alias chains, group logins by person and suggest aliases for typos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lower,
    trim,
    when,
)

from dialtally.domain import calls, dialer
from dialtally.functions.names import email_login
from dialtally.operators.aggregates import union_by_name
from dialtally.operators.graphs import connected_components, resolve_chains
from dialtally.operators.joins import lookup_join
from dialtally.operators.similarity import join_within_one_edit
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables


def resolve_aliases(login_aliases: DataFrame) -> DataFrame:
    """Return each old login's final login and hop count; both are null for a cycle (``looped``)."""
    chains = resolve_chains(
        login_aliases.select("old_login", "new_login").toDF("node", "target")
    )
    is_resolved = col("ended")
    return chains.select(
        col("node").alias("old_login"),
        when(is_resolved, col("target")).alias("final_login"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("looped"),
    )


def build_identity_groups(tables: Tables) -> DataFrame:
    """Return each lowercased login with its group's minimum login and size.

    Logins are linked by an alias or by the same full name, ignoring case and surrounding spaces.
    Logins that share a name are linked to the minimum login for that name rather than pairwise.
    """
    name_cols = ["first_name", "last_name"]
    accounts = union_by_name(
        *(
            table.select("email", *name_cols)
            for table in (tables.dial_counts, tables.agent_states)
        )
    )
    account_logins = materialize(
        dialer.drop_missing_accounts(accounts)
        .select(
            lower(email_login(col("email"))).alias("login"),
            *(lower(trim(name)).alias(name) for name in name_cols),
        )
        .distinct()
    )
    named_logins = account_logins.where("first_name != '' AND last_name != ''")
    min_logins = named_logins.groupBy(*name_cols).agg(F.min("login").alias("other"))
    aliases = tables.login_aliases.select(
        lower("old_login").alias("login"), lower("new_login").alias("other")
    )
    edges = union_by_name(
        aliases,
        lookup_join(named_logins, min_logins, name_cols).select("login", "other"),
    )
    roots = connected_components(edges).toDF("login", "root")
    all_logins = union_by_name(
        account_logins.select("login"),
        aliases.select(explode(array("login", "other")).alias("login")),
    )
    members = materialize(
        union_by_name(all_logins, roots)
        .groupBy("login")
        .agg(coalesce(F.min("root"), "login").alias("person"))
    )
    group_sizes = members.groupBy("person").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["person"]).select(
        "login", "person", "group_size"
    )


def suggest_aliases(tables: Tables) -> DataFrame:
    """Suggest all dialer logins within one edit of each call log agent with no dialer account.

    ``sets`` is the number of sets affected. A distance of 0 means that only the case differs.
    """
    labelled_calls = calls.label_calls(tables.call_log.where(col("caller").isNotNull()))
    agents = calls.count_calls_by_agent(
        labelled_calls, tables.login_aliases, []
    ).select("agent", "sets")
    dialer_agents = (
        dialer.drop_missing_accounts(tables.dial_counts)
        .select(dialer.account_agent())
        .distinct()
    )
    unmatched_agents = agents.join(dialer_agents, "agent", "left_anti")
    logins = dialer_agents.select(
        col("agent").alias("suggested_login"), lower("agent").alias("typed")
    )
    fuzzy_matches = join_within_one_edit(unmatched_agents, logins, "agent", "typed")
    return fuzzy_matches.select("agent", "suggested_login", "distance", "sets")


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of renamed logins to the current login and flag cycles in the alias table."""
    return resolve_aliases(Tables.in_folder(spark, data_dir).login_aliases)


def agent_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the logins that belong to the same person."""
    return build_identity_groups(Tables.in_folder(spark, data_dir))


def login_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for mistyped callers whose sets are not attributed to any dialer account."""
    return suggest_aliases(Tables.in_folder(spark, data_dir))
