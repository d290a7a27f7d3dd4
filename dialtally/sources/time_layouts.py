"""Infer and parse timestamp formats that are unknown in advance and vary between call sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    size,
    when,
)

from dialtally.functions.times import parse_with_format
from dialtally.operators.joins import lookup_join
from dialtally.sources.reports import quarantine_rows
from dialtally.sources.scratch import materialize

# Earlier formats win ties, so a sheet with ambiguous day/month order is parsed as month-first.
CANDIDATE_LAYOUTS = (
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy h:mm AM",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "d/M/yyyy H:mm:ss",
)


def infer_sheet_layouts(
    calls_df: DataFrame, formats: Sequence[str] = CANDIDATE_LAYOUTS
) -> DataFrame:
    """Find the timestamp format that parses the most ``time_text`` values in each ``sheet``.

    ``layout`` is the format's index, or null if no value parses. ``ambiguous`` flags a tie.
    """
    parsed_counts = array(
        *(F.count(parse_with_format(col("time_text"), fmt)) for fmt in formats)
    )
    max_count = when(array_max("readable") > 0, array_max("readable"))
    return (
        calls_df.groupBy("sheet")
        .agg(parsed_counts.alias("readable"))
        .select(
            "sheet",
            (array_position("readable", max_count) - 1).cast("int").alias("layout"),
            (size(F.filter("readable", lambda count: count == max_count)) > 1).alias(
                "ambiguous"
            ),
        )
    )


def parse_with_inferred_layout(
    calls_df: DataFrame,
    formats: Sequence[str] = CANDIDATE_LAYOUTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join calls to ``infer_sheet_layouts`` and parse ``call_ts`` with each sheet's format.

    Expects a non-null ``sheet``. Calls with a non-null but unparseable ``time_text`` are kept with
    a null ``call_ts``. They are also quarantined as ``calls_outside_layout``, and their count is
    logged.
    """
    parse_exprs = [
        when(col("layout") == index, parse_with_format(col("time_text"), fmt))
        for index, fmt in enumerate(formats)
    ]
    joined_df = lookup_join(
        calls_df, materialize(infer_sheet_layouts(calls_df, formats)), ["sheet"]
    )
    parsed_df = materialize(joined_df.withColumn("call_ts", coalesce(*parse_exprs)))
    unparseable_df = parsed_df.where("time_text IS NOT NULL AND call_ts IS NULL")
    quarantine_rows(unparseable_df, output_dir, "calls_outside_layout")
    return parsed_df
