"""Helpers for dates and naive UTC timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    dayofyear,
    expr,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_add,
    unix_micros,
    weekday,
    when,
    year,
)

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
)
_ZONE_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_MISSING_SECONDS_PATTERN = r"(T[0-9]{2}:[0-9]{2})(?!:)"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string with optional zero padding. Return null for invalid input."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if invalid. A missing offset means UTC."""
    zoned_text = when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    timestamp = regexp_replace(zoned_text, _MISSING_SECONDS_PATTERN, "$1:00").try_cast(
        "timestamp"
    )
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def date_key(day: Column | str) -> Column:
    """Return the date dimension key (yyyymmdd as an integer) for a date column."""
    return (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).cast("bigint")


def date_key_of(day: date) -> int:
    """Return the date dimension key for a Python date."""
    return day.year * 10_000 + day.month * 100 + day.day


def week_number(day: Column | str) -> Column:
    """Return the non-ISO week: week 1 starts on the year's first Monday; earlier days are week 0."""
    return floor((dayofyear(day) + 6 - weekday(day)) / 7).cast("int")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two TIMESTAMP_NTZ values, unaffected by daylight saving."""
    start, end = (
        col(column) if isinstance(column, str) else column for column in (start, end)
    )
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")
