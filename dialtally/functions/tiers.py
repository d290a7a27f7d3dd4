"""Round calling hours to quarter hours using the company's rounding tiers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import rint, when


class Tier(NamedTuple):
    """A tier that credits ``step`` hours from ``start`` hundredths of an hour up to the next tier."""

    start: int
    step: float


# The company tiers differ from nearest-quarter rounding: e.g. 13 and 14 hundredths round down.
HOUSE_TIERS = (
    Tier(0, 0.0),
    Tier(15, 0.25),
    Tier(40, 0.5),
    Tier(65, 0.75),
    Tier(90, 1.0),
)


def whole_hours(hours: Column) -> Column:
    """Return the integer part of decimal hours."""
    return hours.cast("bigint")


def hundredths(hours: Column) -> Column:
    """Return the fractional part of decimal hours in hundredths of an hour (not minutes)."""
    return rint((hours - whole_hours(hours)) * 100).cast("int")


def _lookup_tier_value(
    hours: Column, tiers: Sequence[Tier], get_value: Callable[[Tier], float]
) -> Column:
    if not tiers or min(tiers).start != 0:
        raise ValueError("The lowest tier must start at 0 hundredths")
    remainder = hundredths(hours)
    highest_tier, *lower_tiers = sorted(tiers, reverse=True)
    case_expr = when(remainder >= highest_tier.start, get_value(highest_tier))
    for tier in lower_tiers:
        case_expr = case_expr.when(remainder >= tier.start, get_value(tier))
    return case_expr


def tier_start(hours: Column, tiers: Sequence[Tier] = HOUSE_TIERS) -> Column:
    """Return the lower bound of the matching tier in hundredths of an hour."""
    return _lookup_tier_value(hours, tiers, lambda tier: tier.start)


def tier_step(hours: Column, tiers: Sequence[Tier] = HOUSE_TIERS) -> Column:
    """Return the fraction of an hour credited in addition to the whole hours."""
    return _lookup_tier_value(hours, tiers, lambda tier: float(tier.step))


def snap_to_tiers(hours: Column, tiers: Sequence[Tier] = HOUSE_TIERS) -> Column:
    """Return whole hours plus the tier's step: 7.14 rounds to 7.0, 7.15 to 7.25 and 7.90 to 8.0."""
    return whole_hours(hours) + tier_step(hours, tiers)
