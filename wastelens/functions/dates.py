"""Validation and parsing of manually entered dates.

These functions never raise on malformed input, regardless of the session's ANSI and date parser settings.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastelens.functions.text import matches_fully, strip

ISO_DATE_LENGTH = len("yyyy-MM-dd")

# The calendar has no year zero.
_YEAR = r"(?!0000)\d{4}"

# Unambiguous date patterns, each mapped to its year-month-day regex replacement.
_REPAIRABLE_FORMATS = {
    rf"({_YEAR})-(\d\d?)-(\d\d?)": "$1-$2-$3",
    rf"({_YEAR})/(\d\d?)/(\d\d?)": "$1-$2-$3",
    rf"(\d\d?)/(\d\d?)/({_YEAR})": "$3-$1-$2",
    rf"({_YEAR})(\d\d)(\d\d)": "$1-$2-$3",
    rf"({_YEAR})-(\d\d)-(\d\d)[ T]\d\d:\d\d:\d\d": "$1-$2-$3",
}


def has_day_length(text: Column) -> Column:
    """Check whether the string has exactly ten characters. Null input returns false rather than null."""
    return text.isNotNull() & (F.length(text) == ISO_DATE_LENGTH)


def to_stripped_string(value: Column) -> Column:
    """Cast a date column of any type to string and trim surrounding whitespace."""
    return strip(value.cast("string"))


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for other formats and for invalid dates such as ``2024-02-30``."""
    return F.when(matches_fully(text, rf"{_YEAR}-\d\d-\d\d"), text.try_cast("date"))


def is_day(text: Column) -> Column:
    """Check whether the string is a valid ``yyyy-MM-dd`` date."""
    return parse_day(text).isNotNull()


def day_status(text: Column) -> Column:
    """Classify a date string as ``missing``, ``wrong_length``, ``not_a_day`` or ``ok``."""
    return (
        F.when(text.isNull(), "missing")
        .when(~has_day_length(text), "wrong_length")
        .when(~is_day(text), "not_a_day")
        .otherwise("ok")
    )


def repair_day(text: Column) -> Column:
    """Trim and parse a date in any repairable format. Return null if it is ambiguous or invalid."""
    trimmed = strip(text)
    candidates = [
        F.when(
            matches_fully(trimmed, pattern),
            F.regexp_replace(trimmed, pattern, replacement),
        )
        for pattern, replacement in _REPAIRABLE_FORMATS.items()
    ]
    return F.coalesce(*candidates).try_cast("date")


def timestamp_ntz_literal(value: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def is_in_days(date_column: str, dates: Collection[dt.date | None]) -> Column:
    """Check whether ``date_column`` is in ``dates``, where ``None`` matches null dates."""
    literals = ", ".join(f"DATE '{date}'" for date in dates if date is not None)
    in_dates = F.expr(f"{date_column} IN ({literals})") if literals else F.lit(False)
    return F.when(F.isnull(date_column), None in dates).otherwise(in_dates)
