"""Reading numbers and times of day that people type.

Menu input is free text: ``' 2'``, ``'02'``, a full-width ``'１'``, ``'7:35:0'``,
``'25:00:00'``, ``'noon'``.  These column functions accept what a person means
by an integer (optional sign, decimal digits of any script, surrounding white
space) and give null for anything else, so bad requests can be set aside
instead of failing the job.

Digits of every script are read by the JVM's own integer parser
(``Long.parseLong`` through ``try_reflect``), which knows the Unicode digit
classes; a parse failure becomes null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkflow.functions.instants import epoch_seconds

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INTEGER = r"(?U)^[+-]?\d+$"


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def is_integer(text: Column) -> Column:
    """Whether trimmed text is an integer: optional sign, then digits of any script."""
    return text.rlike(_INTEGER)


def long_value(text: Column) -> Column:
    """BIGINT value of trimmed integer text; null when it is not one or does not fit."""
    return F.call_function(
        "try_reflect", F.lit("java.lang.Long"), F.lit("parseLong"), text
    ).cast("bigint")


def seconds_of_day(text: Column) -> Column:
    """Seconds after midnight for 'h:m:s' text; null when it cannot be read.

    The text is split on ':'; it needs at least three parts and parts after
    the third are ignored.  Each part is an integer with hour 0-23, minute
    0-59 and second 0-59, so '7:35:0' reads as 07:35:00.
    """
    parts = F.split(text, ":")
    h, m, s = (long_value(trimmed(F.get(parts, i))) for i in range(3))
    valid = (F.size(parts) >= 3) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(valid, h * 3600 + m * 60 + s)


def time_on_day(text: Column, day: str) -> Column:
    """The UTC instant of typed 'hh:mm:ss' text on ``day``; null when unreadable."""
    return F.timestamp_seconds(F.lit(epoch_seconds(day)) + seconds_of_day(text))
