"""Strict date parsing and time arithmetic in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_date,
    unix_micros,
    when,
    year,
)

from martwright.functions.columns import as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_YEAR = "(?!0000)[0-9]{4}"
_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME_WITH_OFFSET = "T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"


def iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, or return null if invalid. A plain cast would accept ``2024``."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def compact_date(text: Column | str) -> Column:
    """Parse a strict ``yyyyMMdd`` date, or return null if invalid."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(rf"\A{_YEAR}[0-9]{{4}}\z"), iso_text.try_cast("date"))


def offset_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a UTC offset, or return null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE}{_TIME_WITH_OFFSET}\z"), text.try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a timestamp, or return null on overflow."""
    return timestamp_micros(try_multiply(seconds, lit(1_000_000)))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(instant)
    width_micros = lit(width // MICROSECOND)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * 86_400)


def day_start(day: date) -> datetime:
    """Convert a Python date to a datetime at midnight UTC, for use as a literal."""
    return datetime.combine(day, time.min, UTC)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def whole_hours(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(HOUR // MICROSECOND))


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def quarter_since(start: Column | str, day: Column | str) -> Column:
    """Return the quarter of ``day`` relative to ``start``: 1 for the first three months, 0 or less before.

    Months are added to ``start`` itself and clamp to the month's end, so for a start on
    31 January the second quarter begins on 30 April.
    """
    month_diff = (year(day) - year(start)) * 12 + month(day) - month(start)
    full_months = month_diff - (add_months(start, month_diff) > as_column(day)).cast(
        "int"
    )
    return (floor(full_months / 3) + 1).cast("int")
