"""Data quality checks for timecards and for name matching between payroll and the dialer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from dialtally.domain import dialer, timecards
from dialtally.functions.numbers import parse_number
from dialtally.operators.aggregates import union_by_name, total, sum_columns
from dialtally.plans.scorecard import compute_employee_hours
from dialtally.sources.tables import Tables, read_table

# Maps each hours category to its source column in a pay line.
HOURS_SOURCE_COLUMNS = {
    "regular_hours": "c1",
    "ot1_hours": "c2",
    "ot2_hours": "c3",
    "paid_hours": "c4",
    "unpaid_hours": "c5",
}


def audit_blocks(
    timecard_lines: DataFrame, tolerance_hours: float = 0.005
) -> DataFrame:
    """Reconcile each block's reported total with the sum of its complete pay lines.

    Returns one row per block. Lines before a file's first header form a separate block.
    """
    lines = timecards.with_employee(timecards.classify_lines(timecard_lines))
    status = (
        when(col("header_line").isNull(), "no_header")
        .when(col("total_lines") == 0, "no_total")
        .when(col("total_lines") > 1, "many_totals")
        .when(
            F.abs(col("total_paid") - col("detail_paid")) > tolerance_hours, "mismatch"
        )
        .otherwise("ok")
    )
    blocks = lines.groupBy(
        "file_id", col("employee.line_no").alias("header_line"), "employee.employee_no"
    ).agg(
        F.min("line_no").alias("line_no"),
        count_if("is_total").alias("total_lines"),
        total(when(col("is_total"), col("paid"))).alias("total_paid"),
        total(when(~col("is_total"), col("paid"))).alias("detail_paid"),
    )
    audit_columns = [
        "total_lines",
        "total_paid",
        "detail_paid",
        status.alias("block_status"),
    ]
    return blocks.select("file_id", "line_no", "employee_no", *audit_columns)


def compute_pay_breakdown(timecard_lines: DataFrame) -> DataFrame:
    """Sum regular, overtime, paid and unpaid hours per employee and pay type across all files."""
    is_pay_line = expr("NOT is_header AND c0 IS NOT NULL AND paid IS NOT NULL")
    lines = timecards.classify_lines(timecard_lines).where(
        col("is_header") | is_pay_line
    )
    return (
        timecards.with_employee(lines)
        .where(is_pay_line & col("employee").isNotNull())
        .groupBy("employee.employee_no", col("c0").alias("pay_type"))
        .agg(
            count("*").alias("pay_lines"),
            *(
                total(parse_number(col(source))).alias(name)
                for name, source in HOURS_SOURCE_COLUMNS.items()
            ),
        )
    )


def classify_name_matches(tables: Tables) -> DataFrame:
    """Return the dial export and payroll row counts and the match status for each display name.

    Uses a union and aggregation to avoid join fan-out on duplicate names.
    """
    employee_hours = compute_employee_hours(tables.timecard_lines, tables.nicknames)
    dialer_rows = col("dialer_rows")
    payroll_rows = col("payroll_rows")
    status = (
        when(payroll_rows == 0, "dialer_only")
        .when(dialer_rows == 0, "payroll_only")
        .when((dialer_rows == 1) & (payroll_rows == 1), "matched")
        .otherwise("ambiguous")
    )
    return (
        union_by_name(
            tables.dial_counts.select(
                dialer.account_name(), lit(1).alias("dialer_rows")
            ),
            employee_hours.withColumn("payroll_rows", lit(1)),
        )
        .where(col("agent_name").isNotNull())
        .groupBy("agent_name")
        .agg(
            *sum_columns("dialer_rows", "payroll_rows"),
            F.sum("paid_hours").alias("paid_hours"),
        )
        .withColumn("match_status", status)
    )


def timecard_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every timecard block for a missing, duplicate or incorrect total."""
    return audit_blocks(read_table(spark, data_dir, "timecard_lines"))


def timecard_pay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate timecard hours by employee and pay type."""
    return compute_pay_breakdown(read_table(spark, data_dir, "timecard_lines"))


def payroll_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each display name as matched, ambiguous, dialer-only or payroll-only."""
    return classify_name_matches(Tables.in_folder(spark, data_dir))
