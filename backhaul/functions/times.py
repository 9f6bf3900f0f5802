"""Timestamp and date conversions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_millis,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
UNIX_EPOCH = date(1970, 1, 1)

# Range of days since the Unix epoch that all table readers can represent in any time zone.
MIN_EPOCH_DAY = (date(1, 1, 3) - UNIX_EPOCH).days
MAX_EPOCH_DAY = (date(9999, 12, 31) - UNIX_EPOCH).days


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return lit(timestamp.astimezone(UTC))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the supported date range."""
    ms_per_day = SECONDS_PER_DAY * 1000
    return timestamp_millis(
        when(
            millis.between(MIN_EPOCH_DAY * ms_per_day, MAX_EPOCH_DAY * ms_per_day),
            millis,
        )
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))
