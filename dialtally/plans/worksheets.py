"""Audit jobs that expose the scorecard's intermediate results, one business rule at a time.

To help trace a disputed metric, each job applies a single rule to a full raw table, showing which
calls fall in the period, how a name was parsed, or why 7.14 hours round to 7. The jobs call the
same functions as the scorecard.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, substring

from dialtally.domain import calls, dialer, timecards
from dialtally.functions import names, numbers, tiers, times
from dialtally.operators import aggregates, columns, joins
from dialtally.period import DEFAULT_PERIOD, Period
from dialtally.plans import scorecard, scorecard_jobs
from dialtally.sources.tables import read_table


def dialer_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, account and team of each row in the dial export."""
    dials = read_table(spark, data_dir, "dial_counts")
    roster = dials.select("last_name", "first_name", "email", "agent_group")
    return roster.withColumnsRenamed({"email": "account", "agent_group": "team"})


def calls_in_period(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the call log rows within the period, including its start and end dates."""
    parsed = calls.typed_calls(read_table(spark, data_dir, "call_log"))
    in_period = parsed.where(period.contains(col("call_day")))
    return in_period.select("call_id", "call_day", "caller", "bonus")


def calls_counted_as_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call log rows whose bonus qualifies them as sets, including blank bonuses."""
    call_log = read_table(spark, data_dir, "call_log")
    return call_log.where(calls.is_set()).select("call_id", "caller", "bonus")


def call_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's raw timestamp and parsed date."""
    parsed = calls.typed_calls(read_table(spark, data_dir, "call_log"))
    return parsed.select("call_id", "call_time", "call_day")


def caller_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls for each raw spelling of a login."""
    labelled = calls.label_calls(read_table(spark, data_dir, "call_log"))
    return aggregates.count_per_key(labelled, ["login", "caller"], "calls")


def call_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's login and the agent it maps to after alias resolution."""
    labelled = calls.label_calls(read_table(spark, data_dir, "call_log"))
    resolved = calls.with_agent(labelled, read_table(spark, data_dir, "login_aliases"))
    return resolved.select("call_id", "login", "agent")


def calls_per_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call log rows per login, excluding rows without a caller."""
    labelled = calls.label_calls(read_table(spark, data_dir, "call_log"))
    return aggregates.count_per_key(labelled, ["login"], "calls")


def dial_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the email and numeric columns from the dial export."""
    dials = read_table(spark, data_dir, "dial_counts")
    return dials.select(
        "email", *map(columns.quoted, columns.numeric_column_names(dials))
    )


def used_dial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null outcome columns from the dial export."""
    dials = read_table(spark, data_dir, "dial_counts")
    return columns.drop_null_columns(dials, dialer.outcome_columns(dials))


def dials_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dial row's login and its total across all outcomes."""
    dials = read_table(spark, data_dir, "dial_counts")
    return dials.select(
        dialer.account_agent(), dialer.outcome_total(dials).alias("dials")
    )


def account_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dial row's email and the login used as its join key."""
    return read_table(spark, data_dir, "dial_counts").select(
        "email", dialer.account_agent()
    )


def account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dial row's email and the display name used as the payroll join key."""
    return read_table(spark, data_dir, "dial_counts").select(
        "email", dialer.account_name()
    )


def dials_beside_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join dial rows to contact rows on login."""
    crosstab = read_table(spark, data_dir, "contact_counts")
    contacts = crosstab.select(
        dialer.account_agent(), dialer.outcome_total(crosstab).alias("contacts")
    )
    return joins.matching_pairs(dials_per_row(spark, data_dir), contacts, ["agent"])


def contact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded contacts per 100 dials and dials per contact; null on division by zero."""
    return dials_beside_contacts(spark, data_dir).select(
        "agent",
        numbers.percentage("contacts", "dials").alias("contacts_per_dial_pct"),
        numbers.ratio("dials", "contacts").alias("dials_per_contact"),
    )


def calling_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each day's on-call and ready durations into hours, minutes and seconds."""
    durations = read_table(spark, data_dir, "agent_states").unpivot(
        ["email", "work_day"], list(dialer.CALLING_STATES), "state_name", "duration"
    )
    parsed = durations.withColumn("parts", times.parse_duration_parts(col("duration")))
    return parsed.select("email", "work_day", "state_name", "parts.*")


def seconds_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum on-call and ready seconds per account, returning 0 if no duration can be parsed."""
    states = dialer.with_seconds(
        read_table(spark, data_dir, "agent_states"), dialer.CALLING_STATES
    )
    seconds_cols = [dialer.seconds_column(state) for state in dialer.CALLING_STATES]
    return aggregates.sum_per_key(states, ["email"], seconds_cols)


def unrounded_state_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's on-call and ready time as unrounded decimal hours."""
    return scorecard.compute_state_hours(
        read_table(spark, data_dir, "agent_states"), dialer.CALLING_STATES
    )


def rounded_state_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded on-call and ready hours that sum to each account's calling hours."""
    rounded = {
        state: numbers.round_half_even(col(state)) for state in dialer.CALLING_STATES
    }
    return unrounded_state_hours(spark, data_dir).withColumns(rounded)


def _load_reported_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = scorecard.compute_account_hours(read_table(spark, data_dir, "agent_states"))
    return hours.withColumn(
        "calling_hours", numbers.round_half_even(col("calling_hours"))
    )


def hours_and_hundredths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split calling hours into whole hours and the hundredths that determine the rounding tier."""
    hours = col("calling_hours")
    return _load_reported_hours(spark, data_dir).withColumns(
        {"whole_hours": tiers.whole_hours(hours), "hundredths": tiers.hundredths(hours)}
    )


def snapped_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's calling hours before and after rounding to the default tiers."""
    rounded_hours = tiers.snap_to_tiers(col("calling_hours"))
    return _load_reported_hours(spark, data_dir).withColumn(
        "calling_hours_rounded", rounded_hours
    )


def lines_with_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timecard lines with a blank cell, one of two conditions for a total line."""
    return read_table(spark, data_dir, "timecard_lines").where(
        timecards.has_blank_cell()
    )


def lines_with_paid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timecard lines with numeric paid hours, one of two conditions for a total line."""
    lines = timecards.classify_lines(read_table(spark, data_dir, "timecard_lines"))
    return lines.where(col("paid").isNotNull()).select("file_id", "line_no", "paid")


def typed_paid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's paid hours as a double and truncated integer, with a string file ID."""
    lines = timecards.classify_lines(read_table(spark, data_dir, "timecard_lines"))
    hours = lines.select("file_id", "line_no", "paid", col("paid").alias("whole_hours"))
    return columns.cast_columns(hours, {"file_id": "string", "whole_hours": "bigint"})


def header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header line of each employee's timecard block."""
    lines = read_table(spark, data_dir, "timecard_lines")
    return lines.where(timecards.is_header()).select("file_id", "line_no", "c0", "c1")


def listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's ``Last, First`` name with the parsed first name and last initial."""
    return header_lines(spark, data_dir).select(
        col("c1").alias("listed_name"),
        names.listed_first_name(col("c1")).alias("first_name"),
        substring("c1", 1, 1).alias("last_initial"),
    )


def totals_under_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timecard total with its matching employee header."""
    return timecards.get_employee_totals(
        read_table(spark, data_dir, "timecard_lines")
    ).select(
        "file_id",
        "line_no",
        col("employee.line_no").alias("header_line"),
        "employee.employee_no",
        "employee.listed_name",
        "paid",
    )


def accounts_beside_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join dial rows to timecard totals on display name."""
    payroll = scorecard.compute_employee_hours(
        read_table(spark, data_dir, "timecard_lines"),
        read_table(spark, data_dir, "nicknames"),
    )
    return joins.pairs_and_leftovers(
        account_names(spark, data_dir), payroll, ["agent_name"]
    )


def logins_by_sets(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return set counts in scorecard order: sets descending, with ties broken by login."""
    sets = scorecard.count_sets(
        read_table(spark, data_dir, "call_log"),
        read_table(spark, data_dir, "login_aliases"),
        period.contains,
    )
    return sets.orderBy(desc_nulls_last("sets"), "agent")


def contact_rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each contact rate as a percent label for display."""
    label = numbers.percent_label(col("contacts_per_dial_pct"))
    return contact_rates(spark, data_dir).select(
        "agent", label.alias("contact_rate_label")
    )


def scorecard_as_csv(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the scorecard as CSV to the period's output path and read it back."""
    return scorecard_jobs.agent_scorecard(spark, data_dir, period, output_dir, "csv")
