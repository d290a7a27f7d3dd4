"""Payroll timecard reports, where hours are linked to an employee only by line order.

An employee's block starts with a header (``ID: 7``, ``Lark, Ada``), lists hours per pay type and
ends with a total whose first cell is blank. A block extends to the next header in the same file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    get,
    lit,
    split,
    struct,
    trim,
    when,
)

from dialtally.functions.numbers import parse_number
from dialtally.operators.columns import with_column_evaluated_once
from dialtally.operators.ordered import forward_fill
from dialtally.sources.exports import TIMECARD_COLUMNS

HEADER_MARKER = "ID:"


def is_header(marker: str = HEADER_MARKER) -> Column:
    """Check whether a line's first cell contains the header marker (case-sensitive)."""
    return coalesce(col("c0").contains(marker), lit(False))


def has_blank_cell(columns: Sequence[str] = TIMECARD_COLUMNS) -> Column:
    """Check whether any of the given columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def classify_lines(timecard_lines: DataFrame) -> DataFrame:
    """Add ``paid`` (the parsed paid hours) and the ``is_header`` and ``is_total`` flags."""
    lines = with_column_evaluated_once(timecard_lines, "paid", parse_number(col("c4")))
    is_total = col("paid").isNotNull() & has_blank_cell()
    return lines.withColumns({"is_header": is_header(), "is_total": is_total})


def with_employee(lines: DataFrame) -> DataFrame:
    """Add ``employee`` to classified lines by forward-filling headers within each file.

    It is a struct of the header's ``line_no``, ``employee_no`` and ``listed_name``, and is null
    before a file's first header. To reduce shuffle size, filter ``lines`` first but keep the headers.
    """
    employee_no = trim(get(split("c0", HEADER_MARKER, 2), 1))
    header = struct(
        "line_no", employee_no.alias("employee_no"), col("c1").alias("listed_name")
    )
    tagged_lines = lines.withColumn("employee", when(col("is_header"), header))
    return forward_fill(tagged_lines, "employee", ["file_id"], "line_no")


def get_headers_and_totals(timecard_lines: DataFrame) -> DataFrame:
    """Return the classified header and total lines with their ``employee``."""
    return with_employee(classify_lines(timecard_lines).where("is_header OR is_total"))


def get_employee_totals(timecard_lines: DataFrame) -> DataFrame:
    """Return the total lines that have a preceding header, with ``paid`` and ``employee``."""
    return get_matched_totals(get_headers_and_totals(timecard_lines))


def get_matched_totals(lines: DataFrame) -> DataFrame:
    """Filter the output of ``get_headers_and_totals`` to totals that have a preceding header."""
    return lines.where("is_total AND employee IS NOT NULL")


def find_unmatched_lines(lines: DataFrame) -> DataFrame:
    """Return unmatched headers and totals from ``get_headers_and_totals`` with their ``problem``."""
    block_start = coalesce("employee.line_no", "line_no").alias("line_no")
    problem = when(~bool_or("is_header"), "no_header").when(
        ~bool_or("is_total"), "no_total"
    )
    blocks = lines.groupBy("file_id", block_start).agg(problem.alias("problem"))
    return blocks.where(col("problem").isNotNull())
