"""Expressions for durations and UTC calendar fields.

Values are computed from epoch time, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

from issueclock.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

# JSON options that preserve microsecond precision in timestamps.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def instant(moment: datetime) -> Column:
    return lit(as_utc(moment))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def weekday_opened(created_at: ColumnOrName = "issue_created_at") -> Column:
    """Return the UTC day of the week the issue was opened (Monday = 0, Sunday = 6)."""
    return weekday(utc_date(created_at))


def hour_opened(created_at: ColumnOrName = "issue_created_at") -> Column:
    return (pmod(unix_seconds(created_at), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )
