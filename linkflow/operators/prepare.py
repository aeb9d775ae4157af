"""Preparing a trajectory log for the feed.

The feed sends a report when the vehicle is moving (``v > 0``), the report
lies in a slot (``t > 0``) and the slot starts within the first ``percent``
of the timeline.  The timeline length is the largest ``t`` of the whole log,
taken before any filter, so stopped vehicles and marker rows count.

The horizon is a scalar subquery: Spark evaluates the global maximum once
(a partial max per task, one tiny merge) and the row filter stays a plain
projection, with no join and no driver round trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.slots import has_slot, horizon, slot_start, slot_time

FEED_ANCHOR_WIDTH = 5
FEED_SHARE_PERCENT = 10


def is_moving(v: Column) -> Column:
    """Speed strictly above zero; null and NaN are not (Spark orders NaN above all)."""
    return v.isNotNull() & ~F.isnan(v) & (v > 0)


def moving(df: DataFrame, v_col: str = "v") -> DataFrame:
    """Keep reports of moving vehicles."""
    return df.where(is_moving(F.col(v_col)))


def duration(df: DataFrame, t_col: str = "t", percent: float = FEED_SHARE_PERCENT) -> DataFrame:
    """One row: the largest ``t`` and the horizon of slots the feed sends."""
    return df.agg(F.max(t_col).alias("max_t")).select(
        "max_t", horizon(F.col("max_t"), percent).alias("horizon")
    )


def horizon_of(df: DataFrame, t_col: str = "t", percent: float = FEED_SHARE_PERCENT) -> Column:
    """The feed horizon of ``df`` as a scalar-subquery column."""
    return df.select(horizon(F.max(t_col), percent)).scalar()


def with_slots(
    df: DataFrame, anchor: str | dt.datetime, width: int = FEED_ANCHOR_WIDTH, t_col: str = "t"
) -> DataFrame:
    """Add ``slot`` and ``time`` to every row (null where the row has no slot)."""
    t = F.col(t_col)
    slot = F.when(has_slot(t), slot_start(t, width))
    return df.withColumn("slot", slot).withColumn("time", slot_time(F.col("slot"), anchor))


def within_horizon(
    df: DataFrame,
    anchor: str | dt.datetime,
    width: int = FEED_ANCHOR_WIDTH,
    percent: float = FEED_SHARE_PERCENT,
    t_col: str = "t",
) -> DataFrame:
    """Rows with a slot that starts below the horizon, with ``slot`` and ``time``.

    A slot starting below the horizon is kept whole, even where ``t`` exceeds it.
    No speed filter is applied.
    """
    limit = horizon_of(df, t_col, percent)
    return with_slots(df, anchor, width, t_col).where(
        F.col("slot").isNotNull() & (F.col("slot") < limit)
    )


def feed_rows(
    df: DataFrame,
    anchor: str | dt.datetime,
    width: int = FEED_ANCHOR_WIDTH,
    percent: float = FEED_SHARE_PERCENT,
    t_col: str = "t",
    v_col: str = "v",
) -> DataFrame:
    """The rows the feed sends, with ``slot`` and ``time``."""
    return moving(within_horizon(df, anchor, width, percent, t_col), v_col)


def feed_rejects(
    df: DataFrame,
    width: int = FEED_ANCHOR_WIDTH,
    percent: float = FEED_SHARE_PERCENT,
    t_col: str = "t",
    v_col: str = "v",
) -> DataFrame:
    """Rows the feed does not send, with the first reason that applies.

    Reasons, in order: ``no_slot`` (t null or <= 0), ``not_moving`` (v null,
    NaN, zero or negative), ``past_horizon`` (slot at or above the horizon).
    """
    t, v = F.col(t_col), F.col(v_col)
    limit = horizon_of(df, t_col, percent)
    reason = (
        F.when(~has_slot(t), F.lit("no_slot"))
        .when(~is_moving(v), F.lit("not_moving"))
        .when(~(slot_start(t, width) < limit), F.lit("past_horizon"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
