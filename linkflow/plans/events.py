"""The shared ``events`` table read as vehicle trajectories.

Events have the shape of position reports: an entity, a place, a time and a
measure.  A user becomes a vehicle, the event type and a bucket of its ``k``
property become a link, and the value becomes a speed.  Hour-wide slots keep
several reports per group, so the statistics and the three questions can be
exercised on a table every deployment has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.slots import has_slot, slot_start, slot_time
from linkflow.operators import metrics, prepare, ranking
from linkflow.operators.ranges import in_half_open_range, in_open_range
from linkflow.session import pin_utc
from linkflow.sources.tables import read_table

# Timeline start of the events, their slot width and the default week (UTC).
EVENTS_ANCHOR = "2024-01-01 00:00:00"
HOUR_SLOT = 3600
WEEK_LO = "2024-01-08 00:00:00"
WEEK_HI = "2024-01-15 00:00:00"
LINK_BUCKETS = 8


def _instant(text: str, seconds: int = 0) -> Column:
    """A zone-less instant, as the events have them."""
    moment = dt.datetime.fromisoformat(text) + dt.timedelta(seconds=seconds)
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def events_trajectories(
    spark: SparkSession, tables_dir: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """One trajectory row per event.

    ``t`` counts whole seconds (rounded down) from the timeline start to the
    event's wall-clock time; both are zone-less, so the difference needs no
    session time zone.  With ``lo`` and ``hi``, events are left out whose hour
    slot can't start in that range; these bounds reach the scan.
    """
    pin_utc(spark)
    ev = read_table(spark, tables_dir, "events")
    if lo is not None and hi is not None:
        ev = ev.where((F.col("ts") > _instant(lo)) & (F.col("ts") < _instant(hi, HOUR_SLOT + 1)))
    start = F.lit(EVENTS_ANCHOR).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, F.col("ts"))
    k = F.get_json_object("props", "$.k").try_cast("int")
    return ev.select(
        "event_id",
        F.col("user_id").cast("string").alias("name"),
        F.lit(1).alias("dn"),
        F.concat(F.lit("O"), (F.col("user_id") % 4).cast("string")).alias("orig"),
        F.concat(F.lit("D"), (F.col("user_id") % 3).cast("string")).alias("dest"),
        F.floor(micros / 1_000_000).cast("bigint").alias("t"),
        F.concat(F.col("event_type"), F.lit("_"), (k % LINK_BUCKETS).cast("string")).alias("link"),
        k.cast("double").alias("x"),
        (F.col("event_id") % 50).cast("double").alias("s"),
        F.col("value").alias("v"),
    )


def _slotted_moving(
    spark: SparkSession, tables_dir: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    rows = prepare.moving(events_trajectories(spark, tables_dir, lo, hi))
    t = F.col("t")
    return (
        rows.where(has_slot(t))
        .withColumn("slot", slot_start(t, HOUR_SLOT))
        .withColumn("time", slot_time(F.col("slot"), EVENTS_ANCHOR))
    )


def events_link_stats(
    spark: SparkSession, tables_dir: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """Hour-slot link statistics over moving event positions; events without a user count for the speed only."""
    return metrics.link_stats(_slotted_moving(spark, tables_dir, lo, hi))


def events_highest_speed(
    spark: SparkSession, tables_dir: str, lo: str = WEEK_LO, hi: str = WEEK_HI
) -> DataFrame:
    """The fastest hour-slot statistic strictly inside the week."""
    stats = in_open_range(events_link_stats(spark, tables_dir, lo, hi), lo, hi)
    return ranking.highest_speed(stats, 1)


def events_least_traffic(
    spark: SparkSession, tables_dir: str, lo: str = WEEK_LO, hi: str = WEEK_HI
) -> DataFrame:
    """The hour-slot statistic with the fewest reports strictly inside the week."""
    stats = in_open_range(events_link_stats(spark, tables_dir, lo, hi), lo, hi)
    return ranking.least_traffic(stats, 1)


def events_longest_routes(
    spark: SparkSession, tables_dir: str, lo: str = WEEK_LO, hi: str = WEEK_HI, k: int = 10
) -> DataFrame:
    """The k users touching the most distinct event-type buckets in the half-open week."""
    rows = in_half_open_range(_slotted_moving(spark, tables_dir, lo, hi), lo, hi)
    return ranking.longest_routes(metrics.route_lengths(rows), k)


def events_horizon_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving event positions whose hour slot starts within the first tenth of the timeline."""
    rows = events_trajectories(spark, tables_dir)
    limit = prepare.horizon_of(rows)
    return (
        _slotted_moving(spark, tables_dir)
        .where(F.col("slot") < limit)
        .select("event_id", "slot", "time")
    )


# DuckDB SQL for the same answers.
_EVENTS = (
    "SELECT event_id, CAST(user_id AS VARCHAR) AS name, 1 AS dn, "
    "'O' || (user_id % 4) AS orig, 'D' || (user_id % 3) AS dest, "
    "CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) - 1704067200 AS t, "
    "event_type || '_' || (CAST(props ->> 'k' AS INTEGER) % 8) AS link, "
    "CAST(props ->> 'k' AS DOUBLE) AS x, CAST(event_id % 50 AS DOUBLE) AS s, value AS v "
    "FROM events"
)
_EV_SLOTTED = (
    "SELECT *, CAST((ceil(t / 3600) - 1) * 3600 AS BIGINT) AS slot, "
    "TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_seconds(CAST((ceil(t / 3600) - 1) * 3600 AS BIGINT)) AS time "
    f"FROM ({_EVENTS}) WHERE t > 0 AND v > 0 AND NOT isnan(v)"
)
_EV_STATS = (
    f"SELECT time, link, avg(v) AS vspeed, count(name) AS vcount FROM ({_EV_SLOTTED}) GROUP BY time, link"
)
_WEEK = (
    "time > TIMESTAMPTZ '2024-01-08 00:00:00+00' AND time < TIMESTAMPTZ '2024-01-15 00:00:00+00'"
)

EVENTS_TRAJECTORIES_SQL = _EVENTS
EVENTS_LINK_STATS_SQL = _EV_STATS
EVENTS_HIGHEST_SPEED_SQL = (
    f"SELECT * FROM ({_EV_STATS}) WHERE {_WEEK} AND NOT isnan(vspeed) "
    "ORDER BY vspeed DESC, time, link LIMIT 1"
)
EVENTS_LEAST_TRAFFIC_SQL = (
    f"SELECT * FROM ({_EV_STATS}) WHERE {_WEEK} ORDER BY vcount, time, link LIMIT 1"
)
EVENTS_LONGEST_ROUTES_SQL = (
    f"SELECT name, count(DISTINCT link) AS max_distance FROM ({_EV_SLOTTED}) "
    "WHERE time >= TIMESTAMPTZ '2024-01-08 00:00:00+00' AND time < TIMESTAMPTZ '2024-01-15 00:00:00+00' "
    "GROUP BY name ORDER BY max_distance DESC, name LIMIT 10"
)
EVENTS_HORIZON_POSITIONS_SQL = (
    f"SELECT event_id, slot, time FROM ({_EV_SLOTTED}) "
    f"WHERE slot < (SELECT floor(max(t) * 10 / 100) FROM ({_EVENTS}))"
)
