"""Distinct links of vehicles in many time ranges at once.

Within a range, a vehicle's link counts where the vehicle reports it first.  So
each report carries the time of the report before it on that link, and a range
counts those whose predecessor lies before the range.  Every vehicle and link
then gives a range one row at most, and nothing has to be made distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.operators.range_join import join_time_ranges


def with_previous(reports: DataFrame, part_seconds: int = 3600) -> DataFrame:
    """Reports (time, name, link) with ``previous``, the latest earlier time of that name and link; null for the first.

    Equal reports count once; those without a time are left out.  Names
    and links are dealt in parts of an hour, so no vehicle that stands on one
    link all day fills a task; the last time of each part is carried over.
    """
    part = F.floor(F.unix_seconds("time") / part_seconds)
    timed = reports.where(F.col("time").isNotNull()).select("time", "name", "link", part.alias("part")).distinct()
    parts = timed.groupBy("name", "link", "part").agg(F.max("time").alias("last"))
    carried = parts.select("name", "link", "part", F.lag("last").over(Window.partitionBy("name", "link").orderBy("part")).alias("carried"))
    within = timed.withColumn("previous", F.lag("time").over(Window.partitionBy("name", "link", "part").orderBy("time")))
    first = within.where("previous IS NULL").drop("previous").alias("r").join(
        carried.alias("c"),
        F.col("r.name").eqNullSafe(F.col("c.name")) & F.col("r.link").eqNullSafe(F.col("c.link")) & (F.col("r.part") == F.col("c.part")),
    )
    return within.where("previous IS NOT NULL").select("time", "name", "link", "previous").unionByName(
        first.select("r.time", "r.name", "r.link", F.col("c.carried").alias("previous"))
    )


def links_in_ranges(reports: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range (lo <= time < hi) and vehicle, the distinct links: range_id, name, max_distance.

    A vehicle whose reports in a range all lack a link has 0 there.
    """
    seen = with_previous(reports)
    # A report soon after another is first in the ranges that begin between the two, which are few.
    soon = F.col("previous") >= F.col("time") - F.expr("INTERVAL 60 SECONDS")
    begins = ranges.where(F.col("lo") < F.col("hi")).withColumn("minute", F.floor(F.unix_seconds("lo") / 60))
    minutes = F.array_distinct(F.array(F.floor(F.unix_seconds("previous") / 60), F.floor(F.unix_seconds("time") / 60)))
    going_on = (
        seen.where(soon)
        .withColumn("minute", F.explode(minutes))
        .join(F.broadcast(begins), "minute")
        .where((F.col("previous") < F.col("lo")) & (F.col("lo") <= F.col("time")) & (F.col("time") < F.col("hi")))
    )
    arriving = join_time_ranges(seen.where(~F.coalesce(soon, F.lit(False))), ranges, include_lo=True).where(
        F.col("previous").isNull() | (F.col("previous") < F.col("lo"))
    )
    counted = going_on.select("range_id", "name", "link").unionByName(arriving.select("range_id", "name", "link"))
    return counted.groupBy("range_id", "name").agg(F.count("link").alias("max_distance"))
