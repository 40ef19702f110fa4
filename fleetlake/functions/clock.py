"""UTC calendar arithmetic on Unix milliseconds, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_millis,
    unix_date,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the supported timestamp range (years 1 to 9999).
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without overflow."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def utc_date(millis: Column) -> Column:
    """Return the UTC date, or null if the timestamp is null or outside the years 1 to 9999."""
    date = date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))
    return when(millis.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), date)


def hour_of_day(millis: Column) -> Column:
    """Return the UTC hour (0 to 23) without checking the timestamp range."""
    return call_function("div", pmod(millis, lit(DAY_MS)), lit(HOUR_MS)).cast("int")


def utc_hour(millis: Column) -> Column:
    """Return the UTC hour, or null wherever `utc_date` is null."""
    return when(millis.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), hour_of_day(millis))


def epoch_hour(date: Column, hour: Column) -> Column:
    """Return hours since the Unix epoch, a unique and sortable key for a partition."""
    return unix_date(date) * 24 + hour


def format_hour_label(date: Column, hour: Column) -> Column:
    """A partition as text such as 2026-03-16T07:00; null for the undated partition."""
    return concat(
        date.cast("string"), lit("T"), lpad(hour.cast("string"), 2, "0"), lit(":00")
    )


def parse_hour_label(label: Column) -> dict[str, Column]:
    """Parse a label from `format_hour_label` into `date` and `hour` columns."""
    return {
        "date": substring(label, 1, 10).cast("date"),
        "hour": substring(label, 12, 2).cast("int"),
    }


def received_date() -> Column:
    """Return the UTC date of `received_at`."""
    return utc_date(unix_millis("received_at")).alias("received_date")


def received_hour() -> Column:
    """Return the UTC hour of `received_at`."""
    return utc_hour(unix_millis("received_at")).alias("received_hour")


def is_received_on(date: dt.date) -> Column:
    """Check whether `received_at` is on a UTC date, using a range for Parquet filter pushdown."""
    start_ms = epoch_day(date) * DAY_MS
    received_at = col("received_at")
    return (received_at >= timestamp_millis(lit(start_ms))) & (
        received_at < timestamp_millis(lit(start_ms + DAY_MS))
    )


def epoch_day(date: dt.date) -> int:
    """Return the number of days since the Unix epoch."""
    return (date - dt.date(1970, 1, 1)).days
