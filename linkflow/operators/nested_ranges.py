"""Answers for many time ranges from precomputed intervals.

Time is cut into cells of about a minute, pairs of cells, pairs of pairs and so
on.  Any range consists of a few such intervals, at most two of each size, and
what is left of the cells at its ends.  With the best row of every interval at
hand, a range's best row takes a look at few of them, however long the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A cell has 2 ** 26 microseconds.
CELL_BITS = 26
#: Sizes of intervals; the largest covers some 35 years.
SIZES = 25


def best_per_interval(rows: DataFrame, best: list[str], time_col: str = "time") -> DataFrame:
    """The least of each column in ``best`` for every interval that has rows: size, number and the columns.

    Rows at the same time are combined first, so that what is spread over all
    sizes has a row for each cell and not for each of ``rows``.
    """
    cell = F.shiftright(F.unix_micros(time_col), CELL_BITS)
    cells = rows.groupBy(cell.alias("cell")).agg(*(F.min(name).alias(name) for name in best))
    sizes = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), lambda size: F.call_function("shiftright", F.col("cell"), size)))
    return cells.select(sizes.alias("size", "number"), *best).groupBy("size", "number").agg(*(F.min(name).alias(name) for name in best))


def best_in_ranges(rows: DataFrame, ranges: DataFrame, best: list[str], time_col: str = "time") -> DataFrame:
    """For each range strictly between ``lo`` and ``hi`` the least of each column in ``best``: range_id and the columns.

    Ranges that are null, empty or reversed, or that hold no rows, are left out.
    """
    # The first and the last microsecond inside, and the whole cells between them.
    open_ranges = ranges.select("range_id", (F.unix_micros("lo") + 1).alias("first"), (F.unix_micros("hi") - 1).alias("last")).where("first <= last")
    cell = lambda micros: F.shiftright(micros, CELL_BITS)
    whole = open_ranges.select("*", cell(F.col("first") + (1 << CELL_BITS) - 1).alias("low"), cell(F.col("last") + 1).alias("high"))

    def of_size(size: Column) -> Column:
        """The intervals of one size that no larger one inside the range covers: those at an odd end."""
        low, high = F.ceil(F.col("low") / F.pow(F.lit(2.0), size)).cast("bigint"), F.call_function("shiftright", F.col("high"), size)
        ends = F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1))
        return F.transform(F.filter(ends, lambda number: number.isNotNull() & (low < high)), lambda number: F.struct(size.alias("size"), number.alias("number")))

    inner = whole.select("range_id", F.inline(F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), of_size)))))
    edges = whole.select("range_id", "first", "last", F.explode(F.array_distinct(F.array(cell(F.col("first")), cell(F.col("last"))))).alias("cell"))
    at = F.unix_micros(time_col)
    times = rows.groupBy(F.col(time_col)).agg(*(F.min(name).alias(name) for name in best)).withColumn("cell", cell(at))
    at_edges = times.join(F.broadcast(edges), "cell").where(at.between(F.col("first"), F.col("last"))).select("range_id", *best)
    inside = best_per_interval(times, best, time_col).join(F.broadcast(inner), ["size", "number"]).select("range_id", *best)
    return inside.unionByName(at_edges).groupBy("range_id").agg(*(F.min(name).alias(name) for name in best))
