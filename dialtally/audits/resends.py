"""Diff resent exports against their previous versions so published reports can be corrected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, struct, when

from dialtally.domain import calls, dialer, inbox, timecards
from dialtally.operators.aggregates import union_by_name, total
from dialtally.sources import exports
from dialtally.sources.scratch import materialize
from dialtally.sources.tables import Tables

# Differences below this threshold are floating-point error from summing hours in a different order.
TOLERANCE = 0.005


def compute_file_metrics(files: DataFrame, login_aliases: DataFrame) -> DataFrame:
    """Compute the metric ``value`` for each file and ``subject``.

    Depending on the export kind, the metric is an agent's sets in the file's week, an account's
    dials, contacts or calling seconds, or the paid hours for an employee number.
    """
    parsed = Tables.of(**exports.parse_all_kinds(files))
    week_calls = calls.get_attributed_calls(parsed.call_log).where(
        inbox.in_own_week(col("call_day"))
    )
    metric_sources = [
        (
            calls.count_calls_by_login(week_calls, login_aliases, ["file_id"]),
            "agent",
            "sets",
        ),
        (parsed.dial_counts, "email", "n_all"),
        (parsed.contact_counts, "email", "n_all"),
        (dialer.with_calling_seconds(parsed.agent_states), "email", "calling_seconds"),
        (
            timecards.get_employee_totals(parsed.timecard_lines),
            "employee.employee_no",
            "paid",
        ),
    ]
    normalized_dfs = (
        df.selectExpr(
            "file_id", f"{subject} AS subject", f"CAST({value} AS double) AS value"
        )
        for df, subject, value in metric_sources
    )
    metrics = union_by_name(*normalized_dfs).dropna(subset="subject")
    return metrics.groupBy("file_id", "subject").agg(total("value").alias("value"))


def diff_resent_files(export_files: DataFrame, login_aliases: DataFrame) -> DataFrame:
    """Return one row per file and subject whose value changed from the previous file version.

    A subject missing from a file is treated as 0. Exports with only one version are not parsed.
    """
    files = inbox.filter_by_kind(export_files, exports.KINDS)
    previous_file_id = lag("file_id").over(
        Window.partitionBy(*inbox.EXPORT_KEYS).orderBy(*inbox.VERSION_ORDER)
    )
    resends = (
        inbox.select_file_metadata(files)
        .withColumn("previous_file_id", previous_file_id)
        .dropna()
    )
    resend = struct("file_id", "previous_file_id", *inbox.EXPORT_KEYS).alias("resend")
    exploded_file_id = explode(array("previous_file_id", "file_id")).alias("file_id")
    files_to_compare = materialize(resends.select(resend, exploded_file_id))
    is_new = col("file_id") == col("resend.file_id")
    return (
        compute_file_metrics(
            inbox.filter_by_file_ids(files, files_to_compare), login_aliases
        )
        .join(files_to_compare, "file_id")
        .groupBy("resend", "subject")
        .agg(
            total(when(~is_new, col("value"))).alias("old_value"),
            total(when(is_new, col("value"))).alias("new_value"),
        )
        .where(F.abs(col("new_value") - col("old_value")) > TOLERANCE)
        .select("resend.*", "subject", "old_value", "new_value")
        .select(
            "file_id",
            "subject",
            "previous_file_id",
            *inbox.EXPORT_KEYS,
            "old_value",
            "new_value",
        )
    )


def resent_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to sets, dials, contacts, calling time or paid hours in each resent export."""
    tables = Tables.in_folder(spark, data_dir)
    return diff_resent_files(tables.export_files, tables.login_aliases)
