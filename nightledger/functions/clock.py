"""Arithmetic on wall-clock timestamps.

All timestamps are `timestamp_ntz`. Spark's `timestampdiff`, `date_trunc` and `unix_timestamp` convert such values
using the session time zone, which shifts them around daylight saving time transitions. These helpers avoid that.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def timestamp_literal(value: datetime | date | None) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight on that day."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: str) -> Column:
    """Cast a timestamp to its calendar date."""
    return expr(f"cast({timestamp} as date)")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return expr(f"cast({end} - {start} as bigint)")


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to epoch seconds, for range frames and buckets. Multiples of 86400 are midnights."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `to_epoch_seconds`."""
    return expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, {seconds})")


def round_to_second(timestamp: str) -> Column:
    """Round a timestamp half up to the warehouse's one-second precision."""
    shifted = f"({timestamp} + interval '0.5' second)"
    return expr(
        f"{shifted} - make_dt_interval(0, 0, 0, extract(second from {shifted}) % 1)"
    )
