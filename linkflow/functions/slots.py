"""Time slots of the feed.

The feed groups reports into slots of ``width`` seconds of elapsed time that
are closed on the right and labelled by their start: slot ``i`` holds
``i < t <= i + width``, so ``t = 5`` lies in slot 0 and ``t = 7.5`` in slot 5.
This is not ``F.window``: Spark's windows are closed on the left.  Rows with
``t <= 0`` or a null ``t`` have no slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.instants import epoch_seconds


def slot_start(t: Column, width: int = 5) -> Column:
    """Start of the right-closed slot holding elapsed time ``t`` (BIGINT)."""
    return ((F.ceil(t / F.lit(width)) - 1) * F.lit(width)).cast("bigint")


def slot_time(slot: Column, anchor: str | dt.datetime) -> Column:
    """Wall-clock time of a slot: the run start (whole seconds) plus the slot."""
    return F.timestamp_seconds(F.lit(epoch_seconds(anchor)) + slot)


def has_slot(t: Column) -> Column:
    return t.isNotNull() & (t > 0)


def assign_slots(
    df: DataFrame, anchor: str | dt.datetime, width: int = 5, t_col: str = "t"
) -> DataFrame:
    """Keep rows that lie in a slot and add ``slot`` and its ``time``."""
    t = F.col(t_col)
    return (
        df.where(has_slot(t))
        .withColumn("slot", slot_start(t, width))
        .withColumn("time", slot_time(F.col("slot"), anchor))
    )


def horizon(max_t: Column, percent: float = 10) -> Column:
    """Slots starting below this many seconds are sent: floor(max_t * percent / 100)."""
    return F.floor(max_t * F.lit(percent) / F.lit(100)).cast("bigint")
