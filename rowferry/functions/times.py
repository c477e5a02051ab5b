"""Timestamp expressions. All are epoch-based, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.text import matches

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def event_time(ts: Column) -> Column:
    """Parse a change's event time from epoch seconds (1 to 10 digits). Returns null for any other value."""
    return F.when(
        matches(ts, "[0-9]{1,10}"), F.timestamp_seconds(ts.try_cast("bigint"))
    )


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
