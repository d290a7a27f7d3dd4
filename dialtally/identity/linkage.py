"""One-to-one record linkage between payroll employees and dialer accounts.

The scorecard matches on first name and last initial, which is prone to collisions. This module
instead resolves each employee to one full dialer name, using the first rule that matches:

``full_name``   exact match, ignoring case, accents, punctuation and suffixes such as Jr
``nickname``    exact match after applying the nickname lookup
``one_typo``    within an edit distance of 1
``short_form``  same last name and first initial, if only one such dialer name remains

The last two rules are fuzzy and apply only to records left unmatched by the first two. People who
resolve to the same name are disambiguated by hours, since paid hours closely track logged-in time.
For the same reason, a fuzzy match is rejected if the hours differ too much.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from dialtally.domain import dialer, timecards
from dialtally.functions.names import plain_letters
from dialtally.functions.times import SECONDS_PER_HOUR
from dialtally.operators.aggregates import union_by_name
from dialtally.operators.joins import lookup_join, replace_from_lookup
from dialtally.operators.pairing import pair_by_value_order
from dialtally.operators.similarity import join_within_one_edit
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

MATCH_RULES = ("full_name", "nickname", "one_typo", "short_form")
FUZZY_MATCH_RULES = MATCH_RULES[2:]
# Reject a fuzzy match if the hours gap exceeds both a workday and this share of the larger value.
HOURS_SLACK = 8
HOURS_TOLERANCE = 0.5


def _normalize_full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join normalized name parts as ``first last``; return null if either is null or empty."""
    is_complete = (length(first_name) > 0) & (length(last_name) > 0)
    return when(is_complete, concat_ws(" ", first_name, last_name))


def _abbreviate_name(name_col: str) -> Column:
    return concat_ws(" ", substring(name_col, 1, 1), substring_index(name_col, " ", -1))


def get_payroll_employees(timecard_lines: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Return the listed name, its normalized variants and the paid hours per employee number.

    If a timecard block has multiple totals, the last is used. Names without a comma may be in
    either first-last or last-first order.
    """
    last_total = max_by("paid", when(col("is_total"), col("line_no")))
    raw_name = col("listed_name")
    first_name = when(raw_name.contains(","), get(split(raw_name, ","), 1)).otherwise(
        regexp_extract(raw_name, r"\A\s*(\S*)", 1)
    )
    last_name = when(
        raw_name.contains(","), substring_index(raw_name, ",", 1)
    ).otherwise(regexp_replace(raw_name, r"\A\s*\S*", ""))
    employees = (
        timecards.get_headers_and_totals(timecard_lines)
        .where(col("employee").isNotNull())
        .groupBy("file_id", "employee")
        .agg(last_total.alias("paid"))
        .groupBy("employee.employee_no")
        .agg(
            F.max("employee.listed_name").alias("listed_name"),
            F.sum("paid").alias("paid_hours"),
        )
        .withColumns(
            {"first": plain_letters(first_name), "last": plain_letters(last_name)}
        )
        .withColumn("formal", col("first"))
    )
    formal_names = nicknames.groupBy(plain_letters(col("nickname"))).agg(
        F.min(plain_letters(col("first_name")))
    )
    return replace_from_lookup(employees, "formal", formal_names).select(
        "employee_no",
        "listed_name",
        "paid_hours",
        _normalize_full_name("first", "last").alias("spelled"),
        _normalize_full_name("formal", "last").alias("formal"),
        when(~raw_name.contains(","), _normalize_full_name("last", "first")).alias(
            "swapped"
        ),
    )


def get_dialer_accounts(dial_counts: DataFrame, agent_states: DataFrame) -> DataFrame:
    """Return one row per account with its name, normalized join ``key`` and logged-in hours."""
    parsed_states = dialer.with_seconds(
        dialer.get_valid_account_days(agent_states), ["logged_in"]
    )
    account_days = dialer.latest_days(
        parsed_states, ["first_name", "last_name", "logged_in_seconds"]
    )
    export_names = dialer.drop_missing_accounts(dial_counts).select(
        "email", "first_name", "last_name"
    )
    name = struct("first_name", "last_name")
    # Prefer the name from the dial export, falling back to the name from the latest work day.
    priority = struct(col("work_day").isNull(), "work_day", name)
    is_complete = col("first_name").isNotNull() & col("last_name").isNotNull()
    first_name = col("name.first_name")
    last_name = col("name.last_name")
    return (
        union_by_name(account_days, export_names)
        .groupBy("email")
        .agg(
            max_by(name, when(is_complete, priority)).alias("name"),
            (F.sum("logged_in_seconds") / SECONDS_PER_HOUR).alias("logged_in_hours"),
        )
        .select(
            "email",
            concat(first_name, lit(" "), last_name).alias("dialer_name"),
            "logged_in_hours",
            _normalize_full_name(
                plain_letters(first_name), plain_letters(last_name)
            ).alias("key"),
        )
    )


def _select_rule_candidates(
    candidates: DataFrame, rule: str, key_col: str = "key"
) -> DataFrame:
    rule_rank = lit(MATCH_RULES.index(rule)).alias("rule")
    return candidates.select(
        "employee_no", "paid_hours", rule_rank, col(key_col).alias("key")
    )


def _find_exact_matches(employees: DataFrame, names: DataFrame) -> DataFrame:
    variants = union_by_name(
        _select_rule_candidates(employees, "full_name", "spelled"),
        _select_rule_candidates(employees, "full_name", "swapped"),
        _select_rule_candidates(employees, "nickname", "formal"),
    ).dropna(subset="key")
    return lookup_join(
        variants, names.withColumn("is_known", lit(True)), ["key"]
    ).where("is_known")


def _find_fuzzy_matches(employees: DataFrame, names: DataFrame) -> DataFrame:
    spellings = employees.select(
        "employee_no",
        "paid_hours",
        explode(array("spelled", "formal")).alias("spelling"),
    ).dropna(subset="spelling")
    typo_matches = (
        join_within_one_edit(
            spellings.select("spelling").distinct(), names, "spelling", "key"
        )
        .groupBy("spelling")
        .agg(min_by("key", struct("distance", "key")).alias("key"))
    )
    unique_key = when(count("*") == 1, F.min("key")).alias("key")
    unambiguous = names.groupBy(_abbreviate_name("key").alias("short")).agg(unique_key)
    abbreviated = spellings.withColumn("short", _abbreviate_name("spelling"))
    return union_by_name(
        _select_rule_candidates(
            lookup_join(spellings, typo_matches, ["spelling"]), "one_typo"
        ),
        _select_rule_candidates(
            lookup_join(abbreviated, unambiguous, ["short"]), "short_form"
        ),
    ).dropna(subset="key")


def _resolve_links(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Select each employee's best candidate name, then pair with same-name accounts by hours."""
    best_matches = candidates.groupBy("employee_no", "paid_hours").agg(
        F.min(struct("rule", "key")).alias("best")
    )

    def to_pairing_input(
        df: DataFrame, id_col: str, rule_expr: str, hours_col: str
    ) -> DataFrame:
        id_expr = (
            f"struct({id_col} AS name, {rule_expr} AS rule, {hours_col} AS hours) AS id"
        )
        return df.selectExpr("key", id_expr, f"zeroifnull({hours_col}) AS figure")

    pairs = pair_by_value_order(
        to_pairing_input(
            best_matches.select("*", "best.*"), "employee_no", "rule", "paid_hours"
        ),
        to_pairing_input(accounts, "email", "0", "logged_in_hours"),
    )
    rule = get(lit(list(MATCH_RULES)), col("left_id.rule"))
    paid = col("left_id.hours")
    logged_in = col("right_id.hours")
    allowed_gap = greatest(
        greatest(paid, logged_in) * HOURS_TOLERANCE, lit(HOURS_SLACK)
    )
    is_rejected = rule.isin(*FUZZY_MATCH_RULES) & (
        F.abs(paid - logged_in) > allowed_gap
    )
    return pairs.where(~is_rejected.eqNullSafe(True)).select(
        col("left_id.name").alias("employee_no"),
        col("right_id.name").alias("email"),
        rule.alias("link_rule"),
        col("rivals").alias("namesakes"),
    )


def link_people(employees: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per link and per unmatched employee or account, with no duplicates.

    ``namesakes`` above 1 means the name alone was ambiguous. ``hours_gap`` (paid hours minus
    logged-in hours) shows how closely the hours match.
    """
    employees = materialize(employees)
    accounts = materialize(accounts)
    unmatched_employees = employees
    unmatched_accounts = accounts.dropna(subset="key")
    matches = []
    for find_matches in (_find_exact_matches, _find_fuzzy_matches):
        candidates = find_matches(
            unmatched_employees, unmatched_accounts.select("key").distinct()
        )
        matches.append(materialize(_resolve_links(candidates, unmatched_accounts)))
        unmatched_employees = unmatched_employees.join(
            matches[-1], "employee_no", "left_anti"
        )
        unmatched_accounts = unmatched_accounts.join(matches[-1], "email", "left_anti")
    links = union_by_name(*matches)
    return union_by_name(
        links.join(employees, "employee_no").join(accounts, "email"),
        unmatched_employees,
        accounts.join(links, "email", "left_anti"),
    ).select(
        "employee_no",
        "listed_name",
        "email",
        "dialer_name",
        when(col("email").isNull(), "payroll_only")
        .when(col("employee_no").isNull(), "dialer_only")
        .otherwise("linked")
        .alias("link_status"),
        "link_rule",
        "namesakes",
        "paid_hours",
        "logged_in_hours",
        (col("paid_hours") - col("logged_in_hours")).alias("hours_gap"),
    )


def payroll_person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link timecard employees to dialer accounts."""
    tables = Tables.in_folder(spark, data_dir)
    return link_people(
        get_payroll_employees(tables.timecard_lines, tables.nicknames),
        get_dialer_accounts(tables.dial_counts, tables.agent_states),
    )
