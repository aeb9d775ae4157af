"""Trips in a trajectory log: when each vehicle entered the road and arrived.

A vehicle waits on the marker link ``at_origin`` before it enters the road and
gets one ``arrived`` row at the end of its trip; trips still running when the
log ends have no ``arrived`` row.  Markers are recognised after trimming and
lower-casing, since a few link values carry padding or upper case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions.links import link_name
from linkflow.plans.trajectories import trajectories

ORIGIN_MARKER = "at_origin"
ARRIVAL_MARKER = "arrived"


def is_road_link(link: Column) -> Column:
    return link.isNotNull() & ~link_name(link).isin(ORIGIN_MARKER, ARRIVAL_MARKER)


def trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: origin, destination, first time on the road, arrival time, travel seconds, road links.

    ``depart_t`` is the smallest ``t`` on a road link, ``arrive_t`` the smallest
    ``t`` of an arrival row (null while the trip is running), ``links`` the
    distinct road links reported.  Null names form one group.
    """
    log = trajectories(spark, tables_dir).withColumn("link", link_name(F.col("link")))
    # First per (vehicle, link), then per vehicle: each link of a vehicle is one
    # row after the first level, so the distinct-link count needs no expansion.
    per_link = log.groupBy("name", "link").agg(
        F.min("orig").alias("orig"), F.min("dest").alias("dest"), F.min("t").alias("first_t")
    )
    road = is_road_link(F.col("link"))
    arrival = link_name(F.col("link")) == ARRIVAL_MARKER
    per_vehicle = per_link.groupBy("name").agg(
        F.min("orig").alias("orig"),
        F.min("dest").alias("dest"),
        F.min(F.when(road, F.col("first_t"))).alias("depart_t"),
        F.min(F.when(arrival, F.col("first_t"))).alias("arrive_t"),
        F.count(F.when(road, F.lit(1))).alias("links"),
    )
    return per_vehicle.withColumn("travel_seconds", F.col("arrive_t") - F.col("depart_t")).select(
        "name", "orig", "dest", "depart_t", "arrive_t", "travel_seconds", "links"
    )


def od_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin and destination: completed trips and their mean, shortest and longest travel time."""
    done = trip_times(spark, tables_dir).where(F.col("travel_seconds").isNotNull())
    return done.groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("travel_seconds").alias("mean_seconds"),
        F.min("travel_seconds").alias("min_seconds"),
        F.max("travel_seconds").alias("max_seconds"),
    )


def turning_movements(spark: SparkSession, tables_dir: str, span: int = 600) -> DataFrame:
    """Per link and the link taken next: how many vehicles went that way, and their mean seconds on the first link.

    A pass is an unbroken run of a vehicle's rows on one link, in order of ``t``
    and log index; it lasts until the vehicle's next row elsewhere, so a last run
    isn't counted.  Waiting at the origin is no pass, and ``arrived`` is the next
    link where a trip ends.  Rows without a vehicle, time or link are left out.

    Rows that go on with the link of the row before are dropped first, in spans
    of ``span`` seconds, so that only changes of link meet in one place for a
    vehicle with very many rows.
    """
    log = (
        trajectories(spark, tables_dir)
        .where(F.col("name").isNotNull() & F.col("t").isNotNull() & F.col("link").isNotNull())
        .select("_c0", "name", "t", link_name(F.col("link")).alias("link"))
        .withColumn("span", F.when(~F.isnan("t"), F.floor(F.col("t") / span)))
    )

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("link").over(Window.partitionBy(*group).orderBy("t", "_c0"))
        return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("link")))

    following = Window.partitionBy("name").orderBy("t", "_c0")
    passes = changes(changes(log, "name", "span"), "name").select(
        "link", F.lead("link").over(following).alias("next_link"), (F.lead("t").over(following) - F.col("t")).alias("seconds")
    )
    return (
        passes.where(is_road_link(F.col("link")) & F.col("next_link").isNotNull())
        .groupBy("link", "next_link")
        .agg(F.count(F.lit(1)).alias("passes"), F.avg("seconds").alias("mean_seconds"))
    )


# DuckDB SQL for the same reports over the tables registered as views.
_ROAD = "link IS NOT NULL AND lower(trim(link)) NOT IN ('at_origin', 'arrived')"
TRIP_TIMES_SQL = (
    "SELECT name, orig, dest, depart_t, arrive_t, arrive_t - depart_t AS travel_seconds, links FROM ("
    "SELECT name, min(orig) AS orig, min(dest) AS dest, "
    f"min(CASE WHEN {_ROAD} THEN t END) AS depart_t, "
    "min(CASE WHEN lower(trim(link)) = 'arrived' THEN t END) AS arrive_t, "
    f"count(DISTINCT CASE WHEN {_ROAD} THEN lower(trim(link)) END) AS links "
    "FROM trajectories GROUP BY name)"
)
OD_TRAVEL_TIMES_SQL = (
    "SELECT orig, dest, count(*) AS trips, avg(travel_seconds) AS mean_seconds, "
    "min(travel_seconds) AS min_seconds, max(travel_seconds) AS max_seconds "
    f"FROM ({TRIP_TIMES_SQL}) WHERE travel_seconds IS NOT NULL GROUP BY orig, dest"
)
# Runs of one link by the difference of two row numbers; a run ends where the vehicle's next run begins.
TURNING_MOVEMENTS_SQL = """
WITH log AS (
  SELECT name, t, lower(trim(link)) AS link, row_number() OVER (PARTITION BY name ORDER BY t, _c0) AS place,
    place - row_number() OVER (PARTITION BY name, lower(trim(link)) ORDER BY t, _c0) AS run
  FROM trajectories WHERE name IS NOT NULL AND t IS NOT NULL AND link IS NOT NULL
), runs AS (
  SELECT name, link, min(t) AS first_t, min(place) AS place FROM log GROUP BY name, link, run
), moves AS (
  SELECT link, lead(link) OVER w AS next_link, lead(first_t) OVER w - first_t AS seconds
  FROM runs WINDOW w AS (PARTITION BY name ORDER BY place)
)
SELECT link, next_link, count(*) AS passes, avg(seconds) AS mean_seconds FROM moves
WHERE link NOT IN ('at_origin', 'arrived') AND next_link IS NOT NULL GROUP BY link, next_link
"""
