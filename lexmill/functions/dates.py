"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(epoch_us: Column, width: int) -> Column:
    """Return the index of a timestamp's ``width``-microsecond bucket, counted from the epoch."""
    return call_function("div", epoch_us - pmod(epoch_us, lit(width)), lit(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(
        time_bucket(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
