"""Further traffic reports over the position archive.

The three menu questions pick single (time slot, link) statistics.  These
reports answer the neighbouring questions a traffic team asks of the same
archive: how much traffic each link carried over a whole range, which links
are least used, where vehicles crawl, what each vehicle's trip looked like,
and which documents were archived more than once by replayed batches.

All are two-level aggregations (per slot and link, then per link) or single
group-bys with partial aggregation, so a congested link's reports are combined
in every map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.functions.links import link_name
from linkflow.operators.ranges import in_open_range
from linkflow.operators.ranking import has_speed, top_k
from linkflow.plans.archive import PEAK_HI, PEAK_LO, archive_positions, has_fields

# Mean speed (m/s) below which a slot on a link counts as crawling traffic.
CRAWL_SPEED = 5.0


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with padded and upper-case spellings of a link taken as that link."""
    return archive_positions(spark, tables_dir).withColumn("link", link_name(F.col("link")))


def link_totals(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI
) -> DataFrame:
    """Per link, over reports strictly inside (lo, hi): slots with reports, reports, mean speed.

    ``mean_speed`` averages every non-null speed of the range (weighted by
    reports, not an average of slot averages).
    """
    rows = in_open_range(_positions(spark, tables_dir), lo, hi)
    per_slot = rows.groupBy("time", "link").agg(
        F.count("name").alias("reports"),
        F.sum("v").alias("speed_sum"),
        F.count("v").alias("speeds"),
    )
    return per_slot.groupBy("link").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum("reports").alias("reports"),
        (F.sum("speed_sum") / F.sum("speeds")).alias("mean_speed"),
    )


def least_used_links(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 10
) -> DataFrame:
    """The k links with the fewest reports in total over (lo, hi), ties by link."""
    totals = link_totals(spark, tables_dir, lo, hi)
    return top_k(totals, [F.asc("reports"), F.asc_nulls_last("link")], k)


def congested_links(
    spark: SparkSession,
    tables_dir: str,
    lo: str = PEAK_LO,
    hi: str = PEAK_HI,
    crawl_speed: float = CRAWL_SPEED,
    k: int = 10,
) -> DataFrame:
    """The k links whose slots most often have a mean speed below ``crawl_speed``.

    Slots without a usable mean speed (null or NaN) are not counted.
    """
    rows = in_open_range(_positions(spark, tables_dir), lo, hi)
    per_slot = rows.groupBy("time", "link").agg(F.avg("v").alias("vspeed"))
    measured = per_slot.where(has_speed(F.col("vspeed")))
    per_link = measured.groupBy("link").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("vspeed") < crawl_speed, 1)).alias("crawl_slots"),
    ).withColumn("crawl_share", F.col("crawl_slots") / F.col("slots"))
    order = [F.desc("crawl_share"), F.desc("slots"), F.asc_nulls_last("link")]
    return top_k(per_link, order, k).select("link", "slots", "crawl_slots", "crawl_share")


def vehicle_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle over the whole archive: first and last slot time, reports, distinct links, mean speed."""
    rows = _positions(spark, tables_dir)
    # Per (vehicle, link) first, then per vehicle: the distinct-link count is a
    # plain count of second-level rows and no row is expanded.
    per_link = rows.groupBy("name", "link").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("reports"),
        F.sum("v").alias("speed_sum"),
        F.count("v").alias("speeds"),
    )
    return per_link.groupBy("name").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("reports").alias("reports"),
        F.count("link").alias("links"),
        (F.sum("speed_sum") / F.sum("speeds")).alias("mean_speed"),
    )


def link_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link and UTC hour of day over the whole archive: reports and mean speed.

    The hour is taken from the epoch seconds of the slot time, so the profile
    does not depend on the session time zone.  Reports without a time are left
    out.
    """
    rows = _positions(spark, tables_dir).where(F.col("time").isNotNull())
    hour = F.floor(F.pmod(F.unix_seconds("time"), F.lit(86_400)) / 3600).cast("int")
    return rows.groupBy("link", hour.alias("hour")).agg(
        F.count("name").alias("reports"),
        F.avg("v").alias("mean_speed"),
    )


def jam_episodes(
    spark: SparkSession, tables_dir: str, crawl_speed: float = CRAWL_SPEED, most_gap: int = 60
) -> DataFrame:
    """When and for how long each link was jammed: unbroken runs of slots below ``crawl_speed``.

    A slot's speed is the mean of its reports, compared after rounding to six
    decimals.  A faster slot ends an episode, and so do more than ``most_gap``
    seconds without a slot.  Reports without a time, a link or a usable speed
    are left out.  A link's slots are put in order after its reports are summed
    up, so a busy link has no more rows there than a quiet one.
    """
    rows = _positions(spark, tables_dir).where(
        F.col("time").isNotNull() & F.col("link").isNotNull() & has_speed(F.col("v"))
    )
    slots = rows.groupBy("link", "time").agg(F.avg("v").alias("speed"), F.count(F.lit(1)).alias("reports"))
    in_order = Window.partitionBy("link").orderBy("time")
    seconds = F.unix_micros("time") / 1_000_000
    goes_on = F.lag("slow").over(in_order) & (seconds - F.lag(seconds).over(in_order) <= most_gap)
    slow = (
        slots.withColumn("slow", F.round("speed", 6) < crawl_speed)
        .withColumn("begins", F.when(F.col("slow") & F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("episode", F.sum("begins").over(in_order))
        .where("slow")
    )
    return slow.groupBy("link", "episode").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("slots"),
        F.sum("reports").alias("reports"),
        F.min("speed").alias("lowest_speed"),
    ).drop("episode")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position documents stored more than once (equal in every field but the store id).

    Documents without any field, which malformed messages leave, are no copies.
    """
    rows = archive_positions(spark, tables_dir).where(has_fields())
    return (
        rows.groupBy(*schemas.POSITION_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# DuckDB SQL for the same reports over the tables registered as views.
_PEAK = (
    "time > TIMESTAMPTZ '2024-06-26 08:45:00+00' AND time < TIMESTAMPTZ '2024-06-26 11:30:00+00'"
)
_POSITIONS = "(SELECT * REPLACE (lower(trim(link)) AS link) FROM archived_positions)"
LINK_TOTALS_SQL = (
    "SELECT link, count(*) AS slots, sum(reports) AS reports, sum(speed_sum) / sum(speeds) AS mean_speed "
    "FROM (SELECT time, link, count(name) AS reports, sum(v) AS speed_sum, count(v) AS speeds "
    f"FROM {_POSITIONS} WHERE {_PEAK} GROUP BY time, link) GROUP BY link"
)
LEAST_USED_LINKS_SQL = f"SELECT * FROM ({LINK_TOTALS_SQL}) ORDER BY reports, link NULLS LAST LIMIT 10"
CONGESTED_LINKS_SQL = (
    "SELECT link, count(*) AS slots, count(CASE WHEN vspeed < 5.0 THEN 1 END) AS crawl_slots, "
    "count(CASE WHEN vspeed < 5.0 THEN 1 END) / count(*) AS crawl_share "
    f"FROM (SELECT time, link, avg(v) AS vspeed FROM {_POSITIONS} WHERE {_PEAK} GROUP BY time, link) "
    "WHERE vspeed IS NOT NULL AND NOT isnan(vspeed) GROUP BY link "
    "ORDER BY crawl_share DESC, slots DESC, link NULLS LAST LIMIT 10"
)
VEHICLE_SUMMARIES_SQL = (
    "SELECT name, min(time) AS first_time, max(time) AS last_time, count(*) AS reports, "
    f"count(DISTINCT link) AS links, avg(v) AS mean_speed FROM {_POSITIONS} GROUP BY name"
)
DUPLICATE_DOCUMENTS_SQL = (
    "SELECT time, link, name, dn, orig, dest, t, x, s, v, count(*) AS copies FROM archived_positions "
    "WHERE coalesce(CAST(time AS VARCHAR), link, name, CAST(dn AS VARCHAR), orig, dest, t, CAST(x AS VARCHAR), CAST(s AS VARCHAR), CAST(v AS VARCHAR)) IS NOT NULL "
    "GROUP BY time, link, name, dn, orig, dest, t, x, s, v HAVING count(*) > 1"
)
LINK_SPEED_PROFILE_SQL = (
    "SELECT link, CAST(floor((epoch(time)::BIGINT % 86400) / 3600) AS INTEGER) AS hour, "
    f"count(name) AS reports, avg(v) AS mean_speed FROM {_POSITIONS} "
    "WHERE time IS NOT NULL GROUP BY 1, 2"
)
# An episode begins at a slow slot whose predecessor was fast or too long ago, and ends before the next such or fast slot.
JAM_EPISODES_SQL = f"""
WITH slots AS (
  SELECT link, time, avg(v) AS speed, count(*) AS reports, round(avg(v), 6) < 5 AS slow
  FROM {_POSITIONS} WHERE time IS NOT NULL AND link IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
  GROUP BY link, time
), breaks AS (
  SELECT link, time FROM (
    SELECT *, lag(slow) OVER w AS was_slow, lag(time) OVER w AS before FROM slots WINDOW w AS (PARTITION BY link ORDER BY time)
  ) WHERE NOT slow OR was_slow IS NOT TRUE OR time > before + INTERVAL 60 SECOND
)
SELECT s.link, min(s.time) AS first_time, max(s.time) AS last_time, count(*) AS slots, sum(s.reports) AS reports, min(s.speed) AS lowest_speed
FROM slots s ASOF JOIN breaks b ON s.link = b.link AND s.time >= b.time
WHERE s.slow GROUP BY s.link, b.time
"""
