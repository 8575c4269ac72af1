"""Strict parsing and arithmetic for dates and timezone-naive timestamps.

Results are independent of the session time zone, and invalid input returns null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    datediff,
    lit,
    regexp_replace,
    trunc,
    when,
)

_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)
_NANOS_PER_DAY = 86_400 * 10**9


def parse_millisecond_time(text: Column) -> Column:
    """Parse timestamps like ``2024-03-05T14:22:10.000``; null for other formats or invalid times."""
    return _parse_timestamp_if_matches(text, _ISO_DATETIME_PATTERN + r"\.[0-9]{3}\z")


def parse_zulu_time(text: Column) -> Column:
    """Parse timestamps like ``2023-04-24T11:14:54Z`` with no time zone conversion; otherwise null."""
    return _parse_timestamp_if_matches(text, _ISO_DATETIME_PATTERN + r"Z\z")


def date_from_digits(number: Column) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date, or null if it is invalid."""
    iso_text = regexp_replace(number.cast("string"), "(....)(..)(..)", "$1-$2-$3")
    return when(number.between(1000_00_00, 9999_99_99), iso_text.try_cast("date"))


def date_from_nanos(nanos: Column, epoch: str) -> Column:
    """Convert nanoseconds since midnight on the ``epoch`` date to a date, rounding down."""
    whole_days = call_function("div", nanos, lit(_NANOS_PER_DAY)).cast("int")
    floor_adjustment = (nanos % _NANOS_PER_DAY < 0).cast("int")
    return date_add(lit(epoch).cast("date"), whole_days - floor_adjustment)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def days_between(start: Column, end: Column) -> Column:
    """Return calendar days from ``start`` to ``end``, ignoring the time of day; may be negative."""
    return datediff(end.cast("date"), start.cast("date"))


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``; may be negative."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600


def _parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    # Casting validates the date and is faster than a format parser, but accepts many formats.
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
