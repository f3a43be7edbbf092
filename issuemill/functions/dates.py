"""Date, date key and duration helpers. Dates are in UTC regardless of the session time zone."""

from datetime import date, datetime, timezone
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000


class Calendar(NamedTuple):
    """The inclusive date range covered by the date dimension."""

    first_day: date
    last_day: date

    def covers(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)


CALENDAR = Calendar(date(2010, 1, 1), date(2035, 12, 31))


def as_naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp`` literal for comparison with payload timestamps."""
    return lit(f"{as_naive_utc(moment).isoformat()}Z").cast("timestamp")


def load_time(moment: datetime) -> Column:
    """Return ``moment`` as a literal for comparison with load times, which are ``timestamp_ntz`` values in UTC."""
    return lit(as_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def load_time_to_timestamp(column: str) -> Column:
    return concat(col(column).cast("string"), lit("Z")).cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


@cache
def date_keys(**times: str) -> tuple[Column, ...]:
    """Build a date key for each timestamp column, e.g. ``closed="closed_at"`` produces ``closed_date_key``."""
    return tuple(
        date_key(utc_date(column)).alias(f"{event}_date_key")
        for event, column in times.items()
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, both truncated to whole seconds; negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, with microsecond precision."""
    micros = unix_micros(end) - unix_micros(start)
    return ((micros - pmod(micros, DAY_MICROS)) / DAY_MICROS).cast("int")


def seconds_to_hours(seconds: Column) -> Column:
    return _seconds_to_units(seconds, HOUR_SECONDS)


def seconds_to_days(seconds: Column) -> Column:
    return _seconds_to_units(seconds, DAY_SECONDS)


def _seconds_to_units(seconds: Column, unit_seconds: int) -> Column:
    """Convert seconds to a larger unit, rounding half away from zero to six decimal places.

    Uses decimal division because doubles cannot represent every rounding tie exactly.
    """
    quotient = seconds.cast("decimal(20,0)") / lit(unit_seconds).cast("decimal(12,0)")
    return F.round(quotient, 6).cast("double")
