"""The date range that a report covers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column


def parse_day(text: str) -> date:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, or raise ``ValueError``."""
    error_message = f"{text!r} is not a real date written yyyy-MM-dd"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(error_message) from error


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's ``unix_date``."""
    return (day - date(1970, 1, 1)).days


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Build a period from two ``yyyy-MM-dd`` strings."""
        return cls(parse_day(start), parse_day(end))

    def contains(self, day: Column) -> Column:
        """Return whether a date column falls within the period, or null for a null date."""
        return day.between(self.start, self.end)

    def stamp(self, name: str) -> str:
        """Build an output name by appending the start and end dates to ``name``."""
        return f"{name}_{self.start}_{self.end}"


DEFAULT_PERIOD = Period(date(2024, 2, 12), date(2024, 3, 24))
