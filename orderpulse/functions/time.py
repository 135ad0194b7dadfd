"""UTC time arithmetic as Column expressions.

Buckets are computed from epoch microseconds, so they are UTC whatever the
session time zone is, and stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
_MICROS = 1_000_000


def as_utc(value: str | datetime) -> datetime:
    """Parse a parameter like '2026-05-13 20:30:00' as a UTC instant."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    parsed = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def epoch_micros(value: datetime) -> int:
    """Exact microseconds since the epoch of a UTC instant."""
    v = as_utc(value)
    return (v - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def floor_instant(value: datetime, seconds: int) -> datetime:
    """Python-side truncation of a UTC instant to a whole unit."""
    epoch = int(value.timestamp() // seconds * seconds)
    return datetime.fromtimestamp(epoch, UTC)


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(as_utc(value)).cast("timestamp")


def date_lit(value: date) -> Column:
    return F.lit(value).cast("date")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a whole number of seconds since the epoch (UTC)."""
    unit = seconds * _MICROS
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit)))


def ceil_to(ts: Column, seconds: int) -> Column:
    """Smallest unit boundary at or after the timestamp."""
    unit = seconds * _MICROS
    m = F.unix_micros(ts)
    rem = F.pmod(m, F.lit(unit))
    return F.timestamp_micros(F.when(rem == 0, m).otherwise(m - rem + unit))


def minute_of(ts: Column) -> Column:
    return floor_to(ts, MINUTE)


def hour_of(ts: Column) -> Column:
    return floor_to(ts, HOUR)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY * _MICROS)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(HOUR * _MICROS)), F.lit(24)).cast("int")


def day_start(day: Column) -> Column:
    """Start of a UTC day as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def diff_ms(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in milliseconds (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1000.0


def diff_seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1_000_000.0


def plus(ts: Column, delta: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(delta / timedelta(microseconds=1))))


def calendar(spark, start: datetime, end: datetime, step: timedelta, name: str):
    """DataFrame with one timestamp per step from start to end inclusive.

    Built from ``spark.range`` so a long calendar is generated in parallel
    rather than as one exploded array.
    """
    step_us = int(step / timedelta(microseconds=1))
    start_us = epoch_micros(start)
    end_us = epoch_micros(end)
    count = max(0, (end_us - start_us) // step_us + 1)
    return spark.range(0, count).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_us)).alias(name)
    )
