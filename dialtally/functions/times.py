"""Parse and convert call timestamps, work days and durations.

All timestamps are timezone-naive, so results do not depend on the session time zone.
Each parser validates its input against a regex first, because Spark's casts are lenient.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    substring_index,
    trunc,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

CALL_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm:ss", "M/d/yyyy H:mm")

# Regex patterns for the three formats above, yyyy/MM/dd and H:M:S.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_TIME_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_US_TIME_PATTERN = rf"\A\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d(?::\d\d)?\z"
_WORK_DAY_PATTERN = rf"\A{_YEAR_PATTERN}/\d\d/\d\d\z"
_DURATION_PATTERN = r"\A\d{1,6}:\d{1,6}:\d{1,6}\z"

# Maps each supported format token to its timestamp field and regex pattern.
_FORMAT_FIELDS = {
    "yyyy": ("year", _YEAR_PATTERN),
    "AM": ("half", "[AP]M"),
    "a": ("half", "[AP]M"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "hh": ("hour", "0[1-9]|1[0-2]"),
    "h": ("hour", "0?[1-9]|1[0-2]"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
}


def _slashes_to_dashes(text: Column) -> Column:
    return replace(text, lit("/"), lit("-"))


def parse_with_format(text: Column, fmt: str) -> Column:
    """A real time written exactly in a layout such as ``M/d/yyyy h:mm AM``, else null.

    Its fields are yyyy, MM, dd, HH, hh, mm and ss; M, d, H and h with one or two digits; and AM, or
    ``a``, for AM and PM. All else stands for itself. Missing parts of the clock are 0.
    """
    fields, regex = [], ""
    for token in re.findall(f"{'|'.join(_FORMAT_FIELDS)}|[^']", fmt):
        field, pattern = _FORMAT_FIELDS.get(token, (None, re.escape(token)))
        fields += [field] if field else []
        regex += f"(?<{field}>{pattern})" if field else pattern
    if len(set(fields)) < len(fields) or not {"year", "month", "day"} <= set(fields):
        raise ValueError(
            f"{fmt!r} must have a year, a month and a day, and no field twice"
        )
    regex = rf"\A{regex}\z"
    time_template = ":".join(
        f"${{{f}}}" if f in fields else "0" for f in ("hour", "minute", "second")
    )
    year_first = regexp_replace(text, regex, "${year}-${month}-${day} " + time_template)
    timestamp = when(text.rlike(regex), year_first).try_cast("timestamp_ntz")
    if "half" not in fields:
        return timestamp
    is_pm = regexp_extract(text, regex, fields.index("half") + 1) == "PM"
    half_day_offset = is_pm.cast("int") - (hour(timestamp) >= 12).cast("int")
    return timestamp + make_dt_interval(hours=12 * half_day_offset)


def parse_call_time(text: Column, formats: Sequence[str] = CALL_TIME_FORMATS) -> Column:
    """Strictly parse a timestamp using the first format that succeeds; null if none does."""
    if tuple(formats) != CALL_TIME_FORMATS:
        return coalesce(*(parse_with_format(text, fmt) for fmt in formats))
    # Fast path: nearly every job uses the default formats, and string slicing halves the parsing cost.
    year_and_time = substring_index(text, "/", -1)
    year_first = concat(
        substring(year_and_time, 1, 4),
        lit("-"),
        _slashes_to_dashes(substring_index(text, "/", 2)),
        substr(year_and_time, lit(5)),
    )
    normalized = when(text.rlike(_ISO_TIME_PATTERN), text).when(
        text.rlike(_US_TIME_PATTERN), year_first
    )
    return normalized.try_cast("timestamp_ntz")


def parse_work_day(text: Column) -> Column:
    """Parse a ``yyyy/MM/dd`` date; null if invalid."""
    return when(text.rlike(_WORK_DAY_PATTERN), _slashes_to_dashes(text)).try_cast(
        "date"
    )


def _split_duration(text: Column) -> list[Column]:
    hours = substring_index(text, ":", 1)
    minutes = substring_index(substring_index(text, ":", 2), ":", -1)
    seconds = substring_index(text, ":", -1)
    return [field.try_cast("bigint") for field in (hours, minutes, seconds)]


def parse_duration_parts(text: Column) -> Column:
    """Parse ``H:M:S`` into an hours/minutes/seconds struct; null if invalid. Hours may exceed 23."""
    hours, minutes, seconds = _split_duration(text)
    parts = struct(
        hours.alias("hours"), minutes.alias("minutes"), seconds.alias("seconds")
    )
    return when(text.rlike(_DURATION_PATTERN), parts)


def duration_seconds(text: Column) -> Column:
    """Convert an ``H:M:S`` duration to seconds; null if invalid."""
    hours, minutes, seconds = _split_duration(text)
    return when(
        text.rlike(_DURATION_PATTERN), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def parts_to_hours(hours: Column, minutes: Column, seconds: Column) -> Column:
    """Convert to decimal hours. The order of addition is fixed because it affects rounding ties."""
    return (hours + minutes / 60) + seconds / SECONDS_PER_HOUR


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole wall-clock seconds from ``start`` to ``end``, ignoring daylight saving."""
    return (end - start).cast("bigint")
