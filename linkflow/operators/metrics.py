"""Aggregations over position reports.

``link_stats`` is algebraic (sum, count), so Spark combines partial results
in every map task before the shuffle: a congested link that holds a large
share of the reports still sends one partial row per task and time slot.
``route_lengths`` is an exact distinct count; Spark first de-duplicates
(name, link) pairs, shuffled on both columns, so a vehicle with very many
reports is spread over tasks and shrinks to at most one row per link before
the per-vehicle count.  The estimated variant instead shuffles one bounded
HyperLogLog sketch per vehicle and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_stats(
    positions: DataFrame, time_col: str = "time", link_col: str = "link"
) -> DataFrame:
    """Mean speed and report count per exact (time, link).

    ``vspeed`` averages the non-null speeds (a NaN makes it NaN, no speed makes
    it null).  ``vcount`` counts reports with a non-null vehicle name, so a
    vehicle reporting twice in a slot counts twice.  Null time and null link
    form groups like any value; links compare exactly.
    """
    return positions.groupBy(
        F.col(time_col).alias("time"), F.col(link_col).alias("link")
    ).agg(F.avg("v").alias("vspeed"), F.count("name").alias("vcount"))


def route_lengths(positions: DataFrame) -> DataFrame:
    """Per vehicle (null names form one group), the exact number of distinct non-null links."""
    return positions.groupBy("name").agg(F.count_distinct("link").alias("max_distance"))


def approx_route_lengths(positions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per vehicle, an estimate of the distinct links (an HLL sketch per vehicle).

    Each map task keeps one Apache DataSketches HLL sketch per vehicle and
    only those are shuffled, so memory per vehicle is bounded whatever the
    number of reports.  Small sets are kept as compact coupon lists, so a
    sketch grows with the vehicle's distinct links, not with a fixed register
    array; with ``lg_config_k = 14`` counts up to a few thousand links stay in
    that mode and come out all but exact, and larger ones within a few percent.
    """
    sketch = F.hll_sketch_agg("link", lg_config_k)
    return positions.groupBy("name").agg(
        F.hll_sketch_estimate(sketch).alias("max_distance_est")
    )
