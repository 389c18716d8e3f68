"""Time arithmetic that does not depend on the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a timestamp column can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def floor_ts(ts: Column, unit_micros: int) -> Column:
    """Start of the half-open, epoch-aligned interval of ``unit_micros``
    that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def millis_to_ts(ms: Column) -> Column:
    """Instant ``ms`` milliseconds after the epoch; null when null or outside
    years 0001 to 9999."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, truncated toward the past."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("long")


def instant_micros(value) -> int:
    """Epoch microseconds of an ISO instant such as 2026-02-05T00:00:00Z
    (a naive value is read as UTC) or of an aware ``datetime``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_ts(value) -> Column:
    """Timestamp literal of an instant given as ISO text or ``datetime``."""
    return F.timestamp_micros(F.lit(instant_micros(value)))
