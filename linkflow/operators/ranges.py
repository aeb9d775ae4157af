"""Time-range filters of the three questions.

Least traffic and highest speed look at statistics strictly inside a range;
longest routes includes the lower end.  Both are plain comparisons, so the
bounds reach the Parquet scan as pushed filters.  A null time is never inside,
and equal or reversed bounds select nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.instants import instant

Bound = str | dt.datetime


def in_open_range(df: DataFrame, lo: Bound, hi: Bound, col: str = "time") -> DataFrame:
    """Rows with ``lo < col < hi``."""
    c = F.col(col)
    return df.where((c > instant(lo)) & (c < instant(hi)))


def in_half_open_range(df: DataFrame, lo: Bound, hi: Bound, col: str = "time") -> DataFrame:
    """Rows with ``lo <= col < hi``."""
    c = F.col(col)
    return df.where((c >= instant(lo)) & (c < instant(hi)))
