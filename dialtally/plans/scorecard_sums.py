"""Scorecard aggregates computed without joining dialer accounts to payroll.

The scorecard joins a name's m accounts to its n employees, many-to-many. Sums over those m x n
rows factor into sums over the two inputs, so one aggregation replaces the join, and a common name
costs only m + n rows, which are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from dialtally.functions.numbers import percentage, ratio, round_half_even
from dialtally.operators.aggregates import union_by_name, total
from dialtally.plans.scorecard import PRODUCTIVITY_COLUMNS, SCORECARD_COLUMNS

_DIALER_METRICS = PRODUCTIVITY_COLUMNS[1:]


def _summary_struct(value_count: Column, value_total: Column) -> Column:
    return struct(value_count.alias("value_count"), value_total.alias("total"))


def _scale_summary(col_name: str, factor: Column) -> Column:
    """Multiply the count and total of the summary struct in ``col_name`` by ``factor``."""
    scaled = when(factor > 0, col(col_name)["total"] * factor).otherwise(0.0)
    return _summary_struct(col(col_name)["value_count"] * factor, scaled)


def aggregate_by_name(
    productivity: DataFrame, payroll: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Summarize the rows ``add_payroll`` would produce, per scope and name.

    ``report_rows`` is the row count. Each metric is a struct of ``value_count`` and ``total``, as
    are ``matched_calling_hours`` and ``matched_paid_hours``, which cover only rows that have both
    values. Null names never match.
    """
    is_paid = col("is_paid")
    combined = union_by_name(
        productivity.withColumns(
            {
                "is_paid": lit(False),
                "sets_per_hour": round_half_even(col("sets_per_hour")),
            }
        ),
        payroll.withColumns(
            {"is_paid": lit(True), "hour_pct": percentage(lit(1), "paid_hours")}
        ),
    )
    name_summaries = combined.groupBy(
        *scope, "agent_name", isnull("agent_name") & is_paid
    ).agg(
        greatest(count_if(~is_paid), lit(1)).alias("rows_per_employee"),
        greatest(count_if(is_paid), lit(1)).alias("rows_per_account"),
        *(
            _summary_struct(count(metric), total(col(metric).cast("double"))).alias(
                metric
            )
            for metric in (*_DIALER_METRICS, "paid_hours", "hour_pct")
        ),
    )
    calling_hours = col("calling_hours")
    hour_pct = col("hour_pct")
    utilization = _summary_struct(
        *(calling_hours[field] * hour_pct[field] for field in ("value_count", "total"))
    )
    return name_summaries.select(
        *scope,
        (col("rows_per_employee") * col("rows_per_account")).alias("report_rows"),
        *(
            _scale_summary(metric, col("rows_per_account")).alias(metric)
            for metric in _DIALER_METRICS
        ),
        _scale_summary("paid_hours", col("rows_per_employee")).alias("paid_hours"),
        utilization.alias("utilization_pct"),
        _scale_summary("calling_hours", col("paid_hours.value_count")).alias(
            "matched_calling_hours"
        ),
        _scale_summary("paid_hours", calling_hours["value_count"]).alias(
            "matched_paid_hours"
        ),
    )


def build_footer(name_summaries: DataFrame) -> DataFrame:
    """Compute each metric's non-null count, sum and unweighted mean from ``aggregate_by_name``."""

    def summarize_metric(metric: str) -> Column:
        value_count = total(f"{metric}.value_count")
        value_total = total(f"{metric}.total")
        return struct(
            lit(metric).alias("measure"),
            value_count.alias("value_count"),
            value_total.alias("total"),
            ratio(value_total, value_count).alias("mean"),
        )

    footers = array(*map(summarize_metric, SCORECARD_COLUMNS[1:]))
    return name_summaries.agg(footers.alias("footers")).select(inline("footers"))
