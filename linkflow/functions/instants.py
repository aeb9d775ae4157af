"""Instants as parameters.

Bounds and anchors arrive as text or ``datetime`` values.  They are turned
into UTC epoch numbers on the driver (a scalar, not data) and enter plans as
``timestamp_micros`` literals, which do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def to_utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Read an instant; text and naive values are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def epoch_micros(value: str | dt.datetime | dt.date) -> int:
    moment = to_utc(value)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def epoch_seconds(value: str | dt.datetime | dt.date) -> int:
    """Whole seconds since the epoch, fractions of a second dropped."""
    return epoch_micros(value) // 1_000_000


def instant(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP literal for the given instant."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
