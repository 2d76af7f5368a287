"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

HOUR_S = 3600
DAY_S = 24 * HOUR_S

# Casts also accept short and padded forms, so check the exact format first. The cast then rejects dates like June 31.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd date in the years 1 to 9999. Invalid values become null."""
    return expr(
        rf"if({column} RLIKE r'{_DATE_PATTERN}\z', try_cast({column} AS date), NULL)"
    )


def parse_time(column: str) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp. Invalid values become null."""
    seconds = (
        f"bigint(try_cast({column} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01')"
    )
    return expr(
        rf"if({column} RLIKE r'{_TIMESTAMP_PATTERN}\z', timestamp_seconds({seconds}), NULL)"
    )


def date_literal(date_str: str) -> Column:
    """Convert a string such as '2019-06-24' to a date literal, raising ValueError if it is invalid."""
    return lit(datetime.date.fromisoformat(date_str).isoformat()).cast("date")


def interval_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned interval of length `seconds` that contains `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Round `timestamp` down to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(interval_number(timestamp, seconds) * seconds)


def slides_per_window(window_s: int, slide_s: int) -> int:
    """Return the number of slide intervals per window, raising ValueError if they do not divide it evenly."""
    if not 0 < slide_s <= window_s or window_s % slide_s:
        raise ValueError(
            f"a span of {window_s} seconds cannot be cut into steps of {slide_s}"
        )
    return window_s // slide_s


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return date_from_unix_date(interval_number(timestamp, DAY_S).cast("int"))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight at the start of `day`."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_S)


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`, unaffected by daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def week_of(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")
