"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_micros`` use the session time zone, which
shifts results around daylight-saving transitions. These expressions are time zone independent.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def time_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, treating naive datetimes as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def time_bucket_micros(ts: Column, length: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing ``ts``, in epoch microseconds."""
    return floor_to(epoch_micros(ts), to_micros(length))


def floor_time(ts: Column, length: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing ``ts``, as a timestamp."""
    return from_epoch_micros(time_bucket_micros(ts, length))


def day_of(ts: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return ts.cast("date")
