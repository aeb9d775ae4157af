"""How many different vehicles used a link, from stored hourly sketches.

A sketch stands for a set of vehicles in a few kilobytes at most.  Sketches of
any hours can be united, and a vehicle in several of them counts once, so the
archive is read once for each hour and never again for a question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.instants import utc_day
from linkflow.operators.ranges import in_half_open_range
from linkflow.plans.archive import archive_positions
from linkflow.session import work_folder

#: Registers are 2 ** 14: estimates of large sets are within a few percent, small sets all but exact.
SKETCH_BITS = 14
SKETCH = "hour timestamp, link string, vehicles binary, day date"


def store_hourly_sketches(positions: DataFrame, path: str) -> None:
    """Add to ``path`` a sketch of the vehicles on each link and UTC hour.

    Positions without a time, link or name are left out; links and names compare
    exactly.  An hour that comes again replaces what was stored of it, so pass
    whole hours.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600)
    usable = positions.where(F.col("time").isNotNull() & F.col("link").isNotNull() & F.col("name").isNotNull())
    sketches = usable.groupBy(hour.alias("hour"), "link").agg(F.hll_sketch_agg("name", SKETCH_BITS).alias("vehicles"))
    out = sketches.select("*", utc_day(F.col("hour")).alias("day"), F.floor(F.unix_seconds("hour") / 3600).alias("number"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "number").parquet(path)


def vehicles_per_link(
    spark: SparkSession, path: str, by: Column | None = None, lo: str | dt.datetime | None = None, hi: str | dt.datetime | None = None
) -> DataFrame:
    """Estimated number of different vehicles for each link, over the stored hours in [lo, hi) or all of them.

    ``by`` groups the hours further, for example by day, and comes first in the result.
    """
    hours = spark.read.schema(SKETCH).parquet(path)
    if lo is not None and hi is not None:
        hours = in_half_open_range(hours, lo, hi, "hour")
    return hours.groupBy(*([] if by is None else [by]), "link").agg(F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles_est"))


def daily_link_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different vehicles on each link per UTC day, from the archive's hourly sketches alone."""
    path = work_folder(spark, "sketches")
    store_hourly_sketches(archive_positions(spark, tables_dir), path)
    return vehicles_per_link(spark, path, by=F.col("day"))
