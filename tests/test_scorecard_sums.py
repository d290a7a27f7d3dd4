"""Test that totals computed from the scorecard's two join inputs match those of the joined rows."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dialtally.plans.scorecard import (
    PRODUCTIVITY_COLUMNS,
    SCORECARD_COLUMNS,
    add_payroll,
)
from dialtally.plans.scorecard_sums import build_footer, aggregate_by_name
from tests.building import make_df
from tests.comparing import assert_same_rows, get_executed_plan

METRIC_COLUMNS = PRODUCTIVITY_COLUMNS[1:]


def test_totals_match_report_with_duplicate_names_nulls_and_zero_hours(spark):
    rng = random.Random(4)
    values = [None, 0.0, -0.25, 1.004, 8.0, 37.5]
    accounts = [
        (
            rng.choice([None, "Ada L", "Bo K", "Cy W"]),
            *rng.choices(values, k=len(METRIC_COLUMNS)),
        )
        for _ in range(40)
    ]
    employees = [
        (rng.choice([None, "Ada L", "Bo K", "Di S"]), rng.choice(values))
        for _ in range(40)
    ]
    schema = ", ".join(
        ["agent_name string", *(f"{name} double" for name in METRIC_COLUMNS)]
    )
    productivity = make_df(spark, schema, accounts)
    payroll = make_df(spark, "agent_name string, paid_hours double", employees)
    report = add_payroll(productivity, payroll).collect()
    sums = aggregate_by_name(productivity, payroll)

    columns = {
        n: [row[n] for row in report if row[n] is not None]
        for n in SCORECARD_COLUMNS[1:]
    }
    expected = [(name, len(v), sum(v), sum(v) / len(v)) for name, v in columns.items()]
    assert_same_rows(build_footer(sums), expected)

    hours = [(row.calling_hours, row.paid_hours) for row in report]
    matched = [pair for pair in hours if None not in pair]
    totals = sums.select(
        F.sum("report_rows"),
        F.sum("matched_paid_hours.value_count"),
        F.sum("matched_calling_hours.total"),
        F.sum("matched_paid_hours.total"),
    )
    assert_same_rows(totals, [(len(report), len(matched), *map(sum, zip(*matched)))])


def test_hot_key_is_aggregated_without_join(spark):
    duplicate_names = spark.range(200_000).select(lit("Ada L").alias("agent_name"))
    productivity = duplicate_names.withColumns(dict.fromkeys(METRIC_COLUMNS, lit(2.0)))
    totals = build_footer(
        aggregate_by_name(
            productivity, duplicate_names.withColumn("paid_hours", lit(8.0))
        )
    )
    assert tuple(totals.collect()[-1]) == (
        "utilization_pct",
        200_000**2,
        25.0 * 200_000**2,
        25.0,
    )
    assert "Join" not in get_executed_plan(totals)
