"""Batch jobs straight from a trajectory log.

The feed sends a report when the vehicle moves, the report lies in a slot and
the slot starts within the first tenth of the timeline; each sent report is
stamped with the wall-clock time of its slot (run start plus slot start).
These jobs compute the same rows, statistics and answers in batch, without a
topic or store in between, and expose each preparation step on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.functions import codec
from linkflow.functions.slots import assign_slots
from linkflow.operators import metrics, prepare, ranking
from linkflow.operators.ranges import in_half_open_range, in_open_range
from linkflow.session import pin_utc
from linkflow.sources.tables import read_table

# Run start of the trajectory feed and the default question range (UTC).
FEED_ANCHOR = "2024-06-26 08:00:00"
FEED_LO = "2024-06-26 08:00:00"
FEED_HI = "2024-06-26 08:20:00"
SLOT_SECONDS = 5


def trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "trajectories")


def moving_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of moving vehicles (v > 0), all columns unchanged."""
    return prepare.moving(trajectories(spark, tables_dir))


def trajectory_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest t of the log and the horizon of slots the feed sends."""
    return prepare.duration(trajectories(spark, tables_dir))


def time_slots(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = SLOT_SECONDS
) -> DataFrame:
    """Each row's slot (closed on the right, labelled by its start) and the slot's time."""
    return assign_slots(trajectories(spark, tables_dir), anchor, width).select(
        "_c0", "slot", "time"
    )


def horizon_positions(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = SLOT_SECONDS
) -> DataFrame:
    """Rows whose slot starts within the first tenth of the timeline, with slot and time."""
    return prepare.within_horizon(trajectories(spark, tables_dir), anchor, width)


def feed_rejects(
    spark: SparkSession, tables_dir: str, width: int = SLOT_SECONDS
) -> DataFrame:
    """Rows the feed leaves out and the first reason for each."""
    return prepare.feed_rejects(trajectories(spark, tables_dir), width).select("_c0", "reason")


def sent_rows(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = SLOT_SECONDS
) -> DataFrame:
    """Exactly the rows the feed sends, with slot and time."""
    return prepare.feed_rows(trajectories(spark, tables_dir), anchor, width)


def sent_rows_between(spark: SparkSession, tables_dir: str, lo: str, hi: str) -> DataFrame:
    """The sent rows whose slot can start in [lo, hi]; these bounds on ``t`` reach the scan."""
    start = dt.datetime.fromisoformat(FEED_ANCHOR)
    first, last = ((dt.datetime.fromisoformat(x) - start).total_seconds() for x in (lo, hi))
    rows = sent_rows(spark, tables_dir)
    return rows.where((F.col("t") > first) & (F.col("t") <= last + SLOT_SECONDS))


def trajectory_link_stats(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = SLOT_SECONDS
) -> DataFrame:
    """Link statistics over the rows the feed would send."""
    return metrics.link_stats(sent_rows(spark, tables_dir, anchor, width))


def link_stats_by_slot_width(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = 60
) -> DataFrame:
    """Coarser link statistics: the feed's rows regrouped into wider slots."""
    return trajectory_link_stats(spark, tables_dir, anchor, width)


def trajectory_highest_speed(
    spark: SparkSession, tables_dir: str, lo: str = FEED_LO, hi: str = FEED_HI
) -> DataFrame:
    """The fastest (time, link) statistic strictly inside (lo, hi)."""
    stats = in_open_range(metrics.link_stats(sent_rows_between(spark, tables_dir, lo, hi)), lo, hi)
    return ranking.highest_speed(stats, 1)


def trajectory_least_traffic(
    spark: SparkSession, tables_dir: str, lo: str = FEED_LO, hi: str = FEED_HI
) -> DataFrame:
    """The (time, link) statistic with the fewest reports strictly inside (lo, hi)."""
    stats = in_open_range(metrics.link_stats(sent_rows_between(spark, tables_dir, lo, hi)), lo, hi)
    return ranking.least_traffic(stats, 1)


def trajectory_longest_routes(
    spark: SparkSession, tables_dir: str, lo: str = FEED_LO, hi: str = FEED_HI, k: int = 10
) -> DataFrame:
    """The k vehicles with the most distinct links among sent rows in [lo, hi)."""
    rows = in_half_open_range(sent_rows_between(spark, tables_dir, lo, hi), lo, hi)
    return ranking.longest_routes(metrics.route_lengths(rows), k)


def encode_messages(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = SLOT_SECONDS
) -> DataFrame:
    """One JSON message per row that lies in a slot, keyed by the log index."""
    slotted = assign_slots(trajectories(spark, tables_dir), anchor, width)
    return slotted.select("_c0", codec.encode_messages(slotted).alias("value"))


def message_roundtrip(
    spark: SparkSession, tables_dir: str, anchor: str = FEED_ANCHOR, width: int = SLOT_SECONDS
) -> DataFrame:
    """Encoded messages decoded again with the archive's fixed schema (t comes back as text)."""
    encoded = encode_messages(spark, tables_dir, anchor, width)
    return codec.decode_messages(encoded, "value", keep=["_c0"], schema=schemas.POSITION)


# DuckDB SQL for the same answers.  ``_FEED`` is the rows the feed sends.
_SLOTTED = (
    "SELECT *, CAST((ceil(t / 5) - 1) * 5 AS BIGINT) AS slot FROM trajectories WHERE t > 0"
)
_H = "(SELECT floor(max(t) * 10 / 100) FROM trajectories)"
_FEED = (
    "SELECT *, TIMESTAMPTZ '2024-06-26 08:00:00+00' + to_seconds(slot) AS time "
    f"FROM ({_SLOTTED}) WHERE slot < {_H} AND v > 0 AND NOT isnan(v)"
)
_FEED_STATS = (
    f"SELECT time, link, avg(v) AS vspeed, count(name) AS vcount FROM ({_FEED}) GROUP BY time, link"
)
_FEED_RANGE = (
    "time > TIMESTAMPTZ '2024-06-26 08:00:00+00' AND time < TIMESTAMPTZ '2024-06-26 08:20:00+00'"
)

MOVING_POSITIONS_SQL = "SELECT * FROM trajectories WHERE v > 0 AND NOT isnan(v)"
TRAJECTORY_DURATION_SQL = (
    "SELECT max(t) AS max_t, CAST(floor(max(t) * 10 / 100) AS BIGINT) AS horizon FROM trajectories"
)
TIME_SLOTS_SQL = (
    "SELECT _c0, slot, TIMESTAMPTZ '2024-06-26 08:00:00+00' + to_seconds(slot) AS time "
    f"FROM ({_SLOTTED})"
)
HORIZON_POSITIONS_SQL = (
    "SELECT *, TIMESTAMPTZ '2024-06-26 08:00:00+00' + to_seconds(slot) AS time "
    f"FROM ({_SLOTTED}) WHERE slot < {_H}"
)
FEED_REJECTS_SQL = (
    "SELECT _c0, CASE WHEN t IS NULL OR t <= 0 THEN 'no_slot' "
    "WHEN v IS NULL OR isnan(v) OR v <= 0 THEN 'not_moving' ELSE 'past_horizon' END AS reason "
    "FROM trajectories WHERE NOT coalesce(t > 0 AND v > 0 AND NOT isnan(v) "
    f"AND (ceil(t / 5) - 1) * 5 < {_H}, false)"
)
TRAJECTORY_LINK_STATS_SQL = _FEED_STATS
TRAJECTORY_HIGHEST_SPEED_SQL = (
    f"SELECT * FROM ({_FEED_STATS}) WHERE {_FEED_RANGE} AND NOT isnan(vspeed) "
    "ORDER BY vspeed DESC, time, link NULLS LAST LIMIT 1"
)
TRAJECTORY_LEAST_TRAFFIC_SQL = (
    f"SELECT * FROM ({_FEED_STATS}) WHERE {_FEED_RANGE} "
    "ORDER BY vcount, time, link NULLS LAST LIMIT 1"
)
TRAJECTORY_LONGEST_ROUTES_SQL = (
    f"SELECT name, count(DISTINCT link) AS max_distance FROM ({_FEED}) "
    "WHERE time >= TIMESTAMPTZ '2024-06-26 08:00:00+00' "
    "AND time < TIMESTAMPTZ '2024-06-26 08:20:00+00' "
    "GROUP BY name ORDER BY max_distance DESC, name NULLS FIRST LIMIT 10"
)
LINK_STATS_BY_SLOT_WIDTH_SQL = (
    "SELECT TIMESTAMPTZ '2024-06-26 08:00:00+00' + to_seconds(slot) AS time, link, "
    "avg(v) AS vspeed, count(name) AS vcount FROM ("
    "SELECT *, CAST((ceil(t / 60) - 1) * 60 AS BIGINT) AS slot FROM trajectories "
    f"WHERE t > 0 AND v > 0 AND NOT isnan(v)) WHERE slot < {_H} GROUP BY slot, link"
)
