"""Timestamp, business date and duration helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    isnotnull,
    lit,
    month,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from stockloom.settings import BUSINESS_ZONE, RECENT_DAYS

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_whole_units(micros: Column, unit_micros: int) -> Column:
    """Convert a duration in microseconds to whole units, truncating toward zero."""
    return call_function("div", micros, lit(unit_micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def floor_to_interval(
    timestamp: Column | str, interval_micros: Column | int, origin_micros: int = 0
) -> Column:
    """Round a timestamp down to an interval boundary, with intervals aligned to the origin."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros - origin_micros, lit(interval_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def business_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in the business time zone, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(timestamp, BUSINESS_ZONE))


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return month_key(day) * 100 + dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyymm format."""
    return year(day) * 100 + month(day)


def instant_from_utc(column: str) -> Column:
    """Interpret a timestamp without a time zone as UTC. A plain cast would use the session time zone."""
    fields = (
        f"extract({field} FROM {column})"
        for field in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
    )
    return expr(f"make_timestamp({', '.join(fields)}, 'UTC')")


def format_business_time(timestamp: Column | str) -> Column:
    """Local time to the second with its offset in hours, such as `2026-03-02 09:05:00+11`."""
    options = {"timeZone": BUSINESS_ZONE, "timestampFormat": "yyyy-MM-dd HH:mm:ssx"}
    return when(isnotnull(timestamp), to_csv(struct(timestamp), options))


def start_of_business_day(day: date) -> datetime:
    """Return midnight at the start of `day` in the business time zone."""
    return datetime.combine(day, time.min, ZoneInfo(BUSINESS_ZONE))


def first_recent_date(as_of: datetime) -> date:
    """Return the first business date of the `RECENT_DAYS` window ending on the date of `as_of`, inclusive."""
    return as_of.astimezone(ZoneInfo(BUSINESS_ZONE)).date() - timedelta(
        days=RECENT_DAYS - 1
    )
