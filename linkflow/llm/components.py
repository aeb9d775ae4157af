"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node that has a link to another.

    ``links`` has two long columns; direction, repeats, nulls and links of a
    node to itself don't matter.  Each round hangs the larger neighbours of
    every node on its smallest neighbour, and then the smaller ones, until every
    component is a star around its smallest node; the number of rounds grows
    with the logarithm of the longest path.  The rounds are written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    link = lambda node, to: F.struct(F.col(node).alias("node"), F.col(to).alias("to"))
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    before, now = None, _digest(stars)
    while now != before and now[0]:
        both = stars.select(F.explode(F.array(link("node", "to"), link("to", "node"))).alias("x")).select("x.*")
        larger = (
            _with_least(both)
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
            .distinct()
        )
        stars = (
            _with_least(larger)
            .select(F.explode(F.array(link("node", "least"), link("to", "least"))).alias("x"))
            .select("x.*")
            .where(F.col("node") != F.col("to"))
            .distinct()
            .checkpoint()
        )
        before, now = now, _digest(stars)
    found = stars.select("node", F.col("to").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _with_least(links: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its node.

    The minimum is taken before the shuffle and joined back, as a join can split
    a node with very many links over tasks.
    """
    return links.join(links.groupBy("node").agg(F.min("to").alias("least")), "node")


def _digest(links: DataFrame) -> tuple:
    """Tells two sets of links apart."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to")), F.sum(F.col("to") % 1_000_003)).first())
