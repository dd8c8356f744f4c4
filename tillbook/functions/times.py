"""Date and timestamp arithmetic.

Arrival timestamps come from a single clock and have no time zone. These expressions never use the
session time zone, so daylight saving transitions cannot affect the results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, month, timestamp_micros, year

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`, comparable with arrival timestamps."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to `timestamp`. Negate it to sort newest first."""
    return timestamp - start_of_day(date(1970, 1, 1))


def interval_to_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return (interval.cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    seconds = micros.cast("decimal(19,0)") / MICROS_PER_SECOND
    return start_of_day(date(1970, 1, 1)) + make_dt_interval(secs=seconds)


def to_event_time(timestamp: Column) -> Column:
    """Interpret `timestamp` as UTC, since watermarks require timestamps with a time zone."""
    return timestamp_micros(interval_to_micros(interval_since_epoch(timestamp)))


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive calendar months differ by one."""
    return year(day) * 12 + month(day) - 1
