"""Parse, divide, round and format numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_replace,
    replace,
    rint,
    translate,
    try_divide,
    when,
)

from dialtally.functions.times import SECONDS_PER_HOUR

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_COUNT_PATTERN = r"\A\d{1,9}\z"
_MONEY_PATTERN = r"\A-?\$\d{1,3}(?:,\d{3}){0,2}\.\d\d\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal (``8``, ``-0.25``, ``.5``, ``1e2``) as a double; null if invalid."""
    value = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def parse_count(text: Column) -> Column:
    """Parse a string of one to nine digits as a bigint; null if invalid."""
    return when(text.rlike(_COUNT_PATTERN), text).try_cast("bigint")


def parse_integer(text: Column) -> Column:
    """Parse an integer as a bigint; null if invalid or out of range."""
    return text.try_cast("bigint")


def parse_decimal_count(text: Column) -> Column:
    """Parse a count as a bigint, accepting spreadsheet values such as ``5.0``; null if invalid."""
    return parse_count(regexp_replace(text, r"\.0*\z", ""))


def parse_cents(text: Column) -> Column:
    """Parse an amount such as ``$5.00`` or ``-$1,000.00`` as integer cents; null if invalid."""
    return when(text.rlike(_MONEY_PATTERN), translate(text, "$,.", "")).try_cast(
        "bigint"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double. Division by zero returns null, never infinity or NaN."""
    return try_divide(numerator, denominator)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``(part / total) * 100``; null if ``total`` is 0."""
    return ratio(part, total) * 100


def per_hour(count: Column, seconds: Column) -> Column:
    """Return the hourly event rate over a duration in seconds; null if the duration is 0."""
    return ratio(count * SECONDS_PER_HOUR, seconds)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values such as
    0.575. One hundredth can move calling hours into the next tier, so the difference matters.
    """
    scale = 10**digits
    return rint(value * scale) / scale


def percent_label(percent: Column) -> Column:
    """Format a percentage with one or two decimal places: ``81.5%``, ``66.67%``, ``100.0%``."""
    rounded = round_half_even(percent)
    without_negative_zero = when(rounded == 0, 0.0).otherwise(rounded)
    label = replace(format_string("%.2f%%", without_negative_zero), lit("0%"), lit("%"))
    return when(percent.isNotNull(), label)
