"""Joining facts to many time ranges at once.

Answering many range requests in one pass needs a range join, which Spark
would otherwise run as a nested loop.  Each range is cut into the fixed-width
time buckets it overlaps; facts get their own bucket; an equi-join on the
bucket followed by the exact bound check finds every (range, fact) pair.  The
range side is broadcast only after counting its bucket rows against a limit;
beyond it the join shuffles on the bucket and adaptive execution splits hot
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 10 MB of (range, bucket) rows: beyond this the join shuffles instead.
BROADCAST_BUCKET_ROWS = 200_000


def _bucket(time_micros, width_seconds: int):
    return F.floor(time_micros / F.lit(width_seconds * 1_000_000)).cast("bigint")


def join_time_ranges(
    facts: DataFrame,
    ranges: DataFrame,
    lo_col: str = "lo",
    hi_col: str = "hi",
    time_col: str = "time",
    include_lo: bool = False,
    bucket_seconds: int = 3600,
    broadcast_limit: int = BROADCAST_BUCKET_ROWS,
) -> DataFrame:
    """Pairs of a range and a fact whose time lies in it.

    The range is ``lo < time < hi`` or, with ``include_lo``, ``lo <= time < hi``.
    Ranges with a null, equal or reversed bound match nothing.
    """
    lo, hi = F.col(lo_col), F.col(hi_col)
    usable = ranges.where(lo.isNotNull() & hi.isNotNull() & (lo < hi))
    buckets = usable.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                _bucket(F.unix_micros(lo), bucket_seconds),
                _bucket(F.unix_micros(hi), bucket_seconds),
            )
        ),
    )
    if buckets.count() <= broadcast_limit:
        buckets = F.broadcast(buckets)
    keyed = facts.where(F.col(time_col).isNotNull()).withColumn(
        "_bucket", _bucket(F.unix_micros(F.col(time_col)), bucket_seconds)
    )
    t = F.col(time_col)
    lower = (t >= lo) if include_lo else (t > lo)
    return keyed.join(buckets, "_bucket").where(lower & (t < hi)).drop("_bucket")
