"""How filters act together: what each removes in every order they can be applied in.

Each filter's failing documents become a table of ids.  Joins of these tables
say which documents a filter removes that the ones before it have left.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root

#: What is counted of every set of documents: all, and those whose labels a filter should keep or remove.
COUNTS = ("docs", "good", "toxic")


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the booleans good (quality is 1) and toxic (toxic is 1); false where no label says so.

    A doc_id with several labels has what any of them says.
    """
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    either = [F.coalesce(mark, F.lit(False)).alias(mark) for mark in ("good", "toxic")]
    return docs.join(marks, "doc_id", "left").select(*docs.columns, *either)


def repeats(docs: DataFrame, text: list[str]) -> DataFrame:
    """The documents whose text one with a smaller doc_id has, too; ``text`` names columns that tell texts apart.

    Rows without a doc_id repeat nothing.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    firsts = named.groupBy(*text).agg(F.min("doc_id").alias("doc_id"))
    return named.join(firsts, [*text, "doc_id"], "left_anti")


def interactions(docs: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter does in each order: a row for each part, order and step.

    ``docs`` has ``row`` (unique and never null), ``part``, ``good`` and
    ``toxic`` (booleans, null counts as false).  ``failing`` has for each
    filter's name a table with the ``row`` of every document that fails it; rows
    that repeat or aren't in ``docs`` count for nothing.

    ``filter_order`` is the filters' names joined, ``step`` counts from 1.  The
    other columns count documents.  kept: left after this step; removed: taken
    away by it; redundant: failing its filter, but gone before; unique_fails:
    failing this filter only; good_lost, toxic_lost: removed ones with that
    label; shapley: what its filter removes, summed over all orders.  An empty
    table gives no rows.

    The documents that fail any of some filters are those failing the first,
    those failing the second but not the first, and so on.  So an anti-join for
    each set of earlier filters gives the counts of every prefix of every order.
    """
    filters = list(failing)
    checkpoint_root(docs.sparkSession)
    docs = docs.select("row", "part", "good", "toxic")
    ids = [docs.join(rows.select("row"), "row", "left_semi").checkpoint() for rows in failing.values()]
    # A set of filters is a number with a bit for each.  Its entry holds what fails its last filter and passes the others.
    left = {0: docs}
    for at, rows in enumerate(ids):
        left[1 << at] = rows
        for passed in range(1, 1 << at):
            last = passed.bit_length() - 1
            left[passed | 1 << at] = left[passed ^ 1 << last | 1 << at].join(ids[last], "row", "left_anti")
    tables = [rows.select("part", F.lit(chosen).alias("set"), "good", "toxic") for chosen, rows in left.items()]
    counted = (
        reduce(DataFrame.union, tables)
        .groupBy("part", "set")
        .agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    return _by_order(counted, filters)


def _by_order(counted: DataFrame, filters: list[str]) -> DataFrame:
    """The counts of every step of every order, from those of the disjoint sets of failing documents."""
    n = len(filters)
    sets, places = F.sequence(F.lit(0), F.lit((1 << n) - 1)), F.sequence(F.lit(0), F.lit(n - 1))
    entry = lambda chosen, count: F.coalesce(F.try_element_at("counts", chosen)[count], F.lit(0).cast("long"))

    def failing_any(count: str) -> Column:
        """For each set of filters, how many documents fail any of them."""
        upto = lambda chosen, at: F.when(F.get(bits, at).bitwiseAND(chosen) > 0, entry(chosen.bitwiseAND(F.get(bits, at) * 2 - 1), count)).otherwise(0)
        return F.transform(sets, lambda chosen: F.aggregate(places, F.lit(0).cast("long"), lambda total, at: total + upto(chosen, at)))

    bits = F.lit([1 << at for at in range(n)])
    # In how many orders exactly the filters of a set come before a given other one.
    weights = F.lit([factorial(s.bit_count()) * factorial(max(0, n - 1 - s.bit_count())) for s in range(1 << n)])
    orders = list(permutations(range(n)))
    names, steps = F.lit(["".join(filters[at] for at in order) for order in orders]), F.lit([1 << at for order in orders for at in order])
    by_part = counted.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("set", F.struct(*COUNTS)))).alias("counts"))
    by_step = (
        by_part.select("part", entry(F.lit(0), "docs").alias("all"), *(failing_any(count).alias(count) for count in COUNTS))
        .select("*", F.posexplode(names).alias("order", "filter_order"))
        .select("*", F.posexplode(F.slice(steps, F.col("order") * n + 1, F.lit(n))).alias("at", "own"))
        .withColumn("before", F.aggregate(F.slice(steps, F.col("order") * n + 1, F.col("at")), F.lit(0), lambda a, b: a + b))
    )
    own, before = F.col("own"), F.col("before")
    removed = lambda earlier, count: F.get(count, earlier.bitwiseOR(own)) - F.get(count, earlier)
    others = F.filter(sets, lambda chosen: chosen.bitwiseAND(own) == 0)
    return by_step.select(
        "part",
        "filter_order",
        (F.col("at") + 1).alias("step"),
        (F.col("all") - F.get("docs", before.bitwiseOR(own))).alias("kept"),
        removed(before, "docs").alias("removed"),
        (F.get("docs", own) - removed(before, "docs")).alias("redundant"),
        removed(F.lit((1 << n) - 1) - own, "docs").alias("unique_fails"),
        removed(before, "good").alias("good_lost"),
        removed(before, "toxic").alias("toxic_lost"),
        F.aggregate(others, F.lit(0).cast("long"), lambda total, s: total + F.get(weights, s) * removed(s, "docs")).alias("shapley"),
    )
