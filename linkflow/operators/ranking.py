"""Top-k answers.

A global ``orderBy().limit(k)`` becomes ``TakeOrderedAndProject``: each task
keeps its own k best rows and only those reach the final merge, so the answer
never funnels the data through one task.  Per-request rankings use
``row_number`` with a ``rank <= k`` filter, which Spark turns into a partial
window group limit before the shuffle.

Ties are broken deterministically: by earlier time, then by link in binary
string order with a null link last; routes by name with a null name first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAT_COLUMNS = ["time", "link", "vspeed", "vcount"]
ROUTE_COLUMNS = ["name", "max_distance"]


def fewest_reports_order() -> list[Column]:
    return [F.asc("vcount"), F.asc("time"), F.asc_nulls_last("link")]


def highest_speed_order() -> list[Column]:
    return [F.desc("vspeed"), F.asc("time"), F.asc_nulls_last("link")]


def longest_routes_order(count_col: str = "max_distance") -> list[Column]:
    return [F.desc(count_col), F.asc_nulls_first("name")]


def has_speed(vspeed: Column) -> Column:
    """A mean speed that can win: neither null nor NaN."""
    return vspeed.isNotNull() & ~F.isnan(vspeed)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank 1..k."""
    best = top_k(df, order, k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns
    )


def least_traffic(stats: DataFrame, k: int = 1) -> DataFrame:
    """The k statistics with the fewest reports."""
    return top_k(stats, fewest_reports_order(), k).select(*STAT_COLUMNS)


def highest_speed(stats: DataFrame, k: int = 1) -> DataFrame:
    """The k statistics with the highest mean speed; null and NaN never win."""
    return top_k(stats.where(has_speed(F.col("vspeed"))), highest_speed_order(), k).select(
        *STAT_COLUMNS
    )


def longest_routes(routes: DataFrame, k: int = 10, count_col: str = "max_distance") -> DataFrame:
    """The k vehicles with the most distinct links."""
    return top_k(routes, longest_routes_order(count_col), k).select("name", count_col)


def top_k_per_group(
    df: DataFrame, group_col: str, order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of every group, ranked 1..k within it."""
    w = Window.partitionBy(group_col).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )
