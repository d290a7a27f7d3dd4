"""Readers and header-to-column mappings for the five CSV exports that feed a scorecard."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat_ws,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from dialtally.functions.numbers import parse_count
from dialtally.operators.aggregates import array_total
from dialtally.session import run_concurrently
from dialtally.sources.csv_files import read_headerless_csv, read_csv_with_header
from dialtally.sources.csv_text import (
    explode_records,
    cell_at,
    cell_value,
    explode_data_records,
    with_header,
    with_named_cells,
    with_header_positions,
)
from dialtally.sources.scratch import materialize

# Parses a cell as a count, returning null if it is invalid.
CountParser = Callable[[Column], Column]

# Maps each export kind to its raw table.
TABLE_BY_KIND = {
    "calls": "call_log",
    "contacts": "contact_counts",
    "dials": "dial_counts",
    "states": "agent_states",
    "timecard": "timecard_lines",
}
KINDS = tuple(TABLE_BY_KIND)
CROSSTAB_KINDS = ("contacts", "dials")

# Maps each table column to its CSV header name.
COLUMN_HEADERS = {
    "call_time": "Date/Time",
    "caller": "Caller",
    "bonus": "WT/SA Bonus",
    "note": "Notes",
    "agent_group": "AGENT GROUP",
    "email": "AGENT",
    "first_name": "AGENT FIRST NAME",
    "last_name": "AGENT LAST NAME",
    "work_day": "DATE",
    "after_call_work": "After Call Work / AGENT STATE TIME",
    "logged_in": "Login / AGENT STATE TIME",
    "not_ready": "Not Ready / AGENT STATE TIME",
    "on_call": "On Call / AGENT STATE TIME",
    "ready": "Ready / AGENT STATE TIME",
    "ringing": "Ringing / AGENT STATE TIME",
}
COUNT_SUFFIX = " / CALLS count"

ACCOUNT_COLUMNS = ("agent_group", "email", "first_name", "last_name")
STATE_COLUMNS = (
    "after_call_work",
    "logged_in",
    "not_ready",
    "on_call",
    "ready",
    "ringing",
)
TIMECARD_COLUMNS = ("c0", "c1", "c2", "c3", "c4", "c5")

COLUMNS_BY_KIND = {
    "calls": ("call_time", "caller", "bonus", "note"),
    "contacts": ACCOUNT_COLUMNS,
    "dials": ACCOUNT_COLUMNS,
    "states": (*ACCOUNT_COLUMNS, "work_day", *STATE_COLUMNS),
}
KINDS_WITH_HEADER = tuple(COLUMNS_BY_KIND)
# Columns required to compute a scorecard.
REQUIRED_COLUMNS = {
    "calls": ("call_time", "caller", "bonus"),
    "contacts": ("email",),
    "dials": ACCOUNT_COLUMNS,
    "states": ("email", "on_call", "ready"),
    "timecard": (),
}


def missing_headers(
    kind: str, column_headers: Mapping[str, str] = COLUMN_HEADERS
) -> Column:
    """Return the header names required for this export kind that are missing from ``header``."""
    required = lit([column_headers[name] for name in REQUIRED_COLUMNS[kind]]).cast(
        "array<string>"
    )
    return array_except(required, "header")


def _get_headers_for_kind(
    kind: str, column_headers: Mapping[str, str]
) -> dict[str, str]:
    return {name: column_headers[name] for name in COLUMNS_BY_KIND[kind]}


def outcome_cells(cell_parser: Callable[[Column], Column] = cell_value) -> Column:
    """Return a crosstab record's non-null count cells as (``heading``, ``cell``) structs."""

    def build_outcome(header_name: Column, cell: Column) -> Column:
        count_cell = when(header_name.endswith(COUNT_SUFFIX), cell_parser(cell))
        return struct(header_name.alias("heading"), count_cell.alias("cell"))

    return F.filter(
        zip_with("header", "cells", build_outcome), lambda x: x["cell"].isNotNull()
    )


def _sum_outcomes(
    outcomes: Column | str, count_parser: CountParser = parse_count
) -> Column:
    """Sum a crosstab's outcome counts, whose columns vary by file. Invalid cells count as 0."""
    return array_total(transform(outcomes, lambda x: count_parser(x["cell"])))


def _timecard_columns(get_cell: Callable[[int], Column]) -> dict[str, Column]:
    cells = {name: get_cell(index) for index, name in enumerate(TIMECARD_COLUMNS)}
    return {"line_no": col("record_no"), **cells}


def parse_exports(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse ``csv_text`` into one row per record, with the columns of the export's raw table.

    Crosstab outcomes are summed into a single ``n_all`` column.
    """
    if kind not in KINDS_WITH_HEADER:
        return explode_records(files_df).withColumns(_timecard_columns(cell_at))
    records_df = explode_data_records(
        files_df, _get_headers_for_kind(kind, COLUMN_HEADERS)
    )
    if kind in CROSSTAB_KINDS:
        return records_df.withColumn("n_all", _sum_outcomes(outcome_cells()))
    return records_df


def parse_crosstabs(files_df: DataFrame) -> DataFrame:
    """Parse dial and contact files together with ``parse_exports``, as they share a layout."""
    return parse_exports(files_df, CROSSTAB_KINDS[0])


def parse_all_kinds(
    files_df: DataFrame, all_small: bool = False
) -> dict[str, DataFrame]:
    """Parse all five export kinds in one pass, keeping the columns that a scorecard needs.

    Returns the raw tables keyed by name. Each row includes its batch keys, ``file_id`` and
    ``line_no``. The result is materialized and partitioned by kind to avoid reparsing on reuse.
    """
    column_headers = {
        name: COLUMN_HEADERS[name]
        for names in REQUIRED_COLUMNS.values()
        for name in names
    }
    records_df = explode_records(
        with_header_positions(with_header(files_df), column_headers), all_small
    )
    is_timecard = col("kind") == "timecard"
    is_crosstab = col("kind").isin(*CROSSTAB_KINDS)
    derived_cols = {
        "n_all": when(is_crosstab, _sum_outcomes(outcome_cells())),
        **_timecard_columns(lambda index: when(is_timecard, cell_at(index))),
    }
    parsed_df = with_named_cells(
        records_df.where(is_timecard | (col("record_no") > 1)), column_headers
    )
    output_cols = [
        "site",
        "week_start",
        "file_id",
        *column_headers,
        *derived_cols,
        "kind",
    ]
    materialized_df = materialize(
        parsed_df.withColumns(derived_cols).select(*output_cols), "kind"
    )
    return {
        table: materialized_df.where(col("kind") == kind)
        for kind, table in TABLE_BY_KIND.items()
    }


def read_export(
    spark: SparkSession,
    kind: str,
    path: str | Sequence[str],
    column_headers: Mapping[str, str] | None = None,
    count_parser: CountParser = parse_count,
) -> DataFrame:
    """Read CSV files of one export kind as raw table rows, with their source file and position.

    ``column_headers`` overrides individual header names. A record from a file that lacks a
    required header fails the job, because reading the column as null would silently change the
    report. Crosstabs also get a ``rejected`` column of cells that ``count_parser`` cannot parse.
    """
    if kind not in KINDS_WITH_HEADER:
        raw_df = read_headerless_csv(spark, path, len(TIMECARD_COLUMNS))
        return raw_df.withColumns(_timecard_columns(col("cells").getItem)).drop("cells")
    column_headers = {**COLUMN_HEADERS, **(column_headers or {})}
    missing = missing_headers(kind, column_headers)
    error_message = concat_ws(" ", "file_id", lit("lacks"), array_join(missing, ", "))
    header_check = when(size(missing) > 0, raise_error(error_message)).otherwise(True)
    records_df = read_csv_with_header(
        spark, path, _get_headers_for_kind(kind, column_headers)
    ).where(header_check)
    if kind in CROSSTAB_KINDS:
        rejected = F.filter("outcomes", lambda x: count_parser(x["cell"]).isNull())
        records_df = records_df.withColumn(
            "outcomes", outcome_cells(lambda cell: cell)
        ).withColumns(
            {"n_all": _sum_outcomes("outcomes", count_parser), "rejected": rejected}
        )
    return records_df.drop("header", "cells", "outcomes")


def read_exports(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    column_headers: Mapping[str, str] | None = None,
    count_parser: CountParser = parse_count,
) -> dict[str, DataFrame]:
    """Read all five exports concurrently and return the raw tables keyed by name.

    ``paths`` is keyed by export kind. Raises ``ValueError`` listing any kinds without a path.
    """
    missing = [kind for kind in KINDS if not paths.get(kind)]
    if missing:
        raise ValueError(
            f"A scorecard needs all five exports; missing: {', '.join(missing)}"
        )
    tables = run_concurrently(
        spark,
        lambda kind: read_export(
            spark, kind, paths[kind], column_headers, count_parser
        ),
        KINDS,
    )
    return dict(zip(TABLE_BY_KIND.values(), tables))
