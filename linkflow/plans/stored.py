"""The range questions asked of the stores a running ingest keeps.

A running ingest writes finalized link statistics and the position archive
to stores; these answer least traffic and highest speed from the statistics
store and longest routes from the archive store, directly.  A store is the path
of a partitioned one or a store object, such as a document collection.  The
time range reaches the store's scan, and the answer is a global top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators import metrics, ranking
from linkflow.plans.archive import PEAK_HI, PEAK_LO
from linkflow.session import pin_utc
from linkflow.sources.stores import Store, link_stats_store, position_archive


def stored_least_traffic(
    spark: SparkSession, stats: Store, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 1
) -> DataFrame:
    """The stored statistic(s) with the fewest reports strictly inside (lo, hi)."""
    pin_utc(spark)
    return ranking.least_traffic(link_stats_store(stats).read(spark, lo, hi), k)


def stored_highest_speed(
    spark: SparkSession, stats: Store, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 1
) -> DataFrame:
    """The stored statistic(s) with the highest mean speed strictly inside (lo, hi)."""
    pin_utc(spark)
    return ranking.highest_speed(link_stats_store(stats).read(spark, lo, hi), k)


def stored_longest_routes(
    spark: SparkSession, archive: Store, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 10
) -> DataFrame:
    """The k vehicles with the most distinct links in [lo, hi) of the archive store."""
    pin_utc(spark)
    rows = position_archive(archive).read(spark, lo, hi, include_lo=True)
    return ranking.longest_routes(metrics.route_lengths(rows), k)
