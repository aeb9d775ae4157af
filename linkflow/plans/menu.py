"""Answering the query menu.

People type a choice (1 least traffic, 2 highest speed, any other integer
longest routes) and two times of day.  All requests are answered in one
distributed pass.  Link statistics are computed once and their best rows kept
for nested intervals of time, of which a request reads a few; a vehicle's links
are counted where it first reports them within a request's range.
Requests that cannot be read are set aside with their id, not failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.typed_text import is_integer, long_value, time_on_day, trimmed
from linkflow.operators import metrics, ranking
from linkflow.operators.first_visits import links_in_ranges
from linkflow.operators.nested_ranges import best_in_ranges
from linkflow.operators.ranges import in_half_open_range
from linkflow.plans.archive import archive_positions
from linkflow.session import checkpoint_root, pin_utc
from linkflow.sources.tables import read_table

# The day the menu's times of day refer to (UTC).
QUERY_DAY = "2024-06-26"

LEAST_TRAFFIC = "least_traffic"
HIGHEST_SPEED = "highest_speed"
LONGEST_ROUTES = "longest_routes"

ANSWER_COLUMNS = [
    "request_id", "rank", "query", "time", "link", "vspeed", "vcount", "name", "max_distance",
]


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "range_requests")


def chosen_query(choice: Column) -> Column:
    """The query a typed choice selects; null when the choice is not an integer.

    1 is least traffic, 2 highest speed and any other integer, however large,
    longest routes.
    """
    text = trimmed(choice)
    value = long_value(text)
    return (
        F.when(~is_integer(text) | text.isNull(), F.lit(None).cast("string"))
        .when(value == 1, F.lit(LEAST_TRAFFIC))
        .when(value == 2, F.lit(HIGHEST_SPEED))
        .otherwise(F.lit(LONGEST_ROUTES))
    )


def parse_time_bounds(spark: SparkSession, tables_dir: str, day: str = QUERY_DAY) -> DataFrame:
    """Each request's typed bounds as instants on ``day``; null where unreadable."""
    return requests(spark, tables_dir).select(
        "request_id",
        time_on_day(F.col("low"), day).alias("low_ts"),
        time_on_day(F.col("high"), day).alias("high_ts"),
    )


def parsed_requests(spark: SparkSession, tables_dir: str, day: str = QUERY_DAY) -> DataFrame:
    """Requests with their query, lo and hi read from the typed text (null where unreadable)."""
    return requests(spark, tables_dir).select(
        "request_id",
        chosen_query(F.col("choice")).alias("query"),
        time_on_day(F.col("low"), day).alias("lo"),
        time_on_day(F.col("high"), day).alias("hi"),
    )


def rejected_requests(spark: SparkSession, tables_dir: str, day: str = QUERY_DAY) -> DataFrame:
    """Requests set aside, with the first part that could not be read."""
    parsed = parsed_requests(spark, tables_dir, day)
    reason = (
        F.when(F.col("query").isNull(), F.lit("choice"))
        .when(F.col("lo").isNull(), F.lit("low"))
        .when(F.col("hi").isNull(), F.lit("high"))
    )
    return parsed.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def answer_menu_requests(spark: SparkSession, tables_dir: str, day: str = QUERY_DAY) -> DataFrame:
    """Answer every readable request on the whole archive, rank 1 upwards per request.

    A range's statistic with the fewest reports and its fastest one are the least
    in the order of each question, ties included, so both come from one table of
    minima.
    """
    checkpoint_root(spark)
    # Typed requests are few; parsing them once into the checkpoint folder keeps
    # the range joins below from re-evaluating the text parsing per use.
    parsed = parsed_requests(spark, tables_dir, day).checkpoint(eager=True)
    valid = parsed.where(
        F.col("query").isNotNull() & F.col("lo").isNotNull() & F.col("hi").isNotNull()
    )
    # All bounds lie on the day, so nothing else is read.
    next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    positions = in_half_open_range(
        archive_positions(spark, tables_dir), f"{day} 00:00:00", f"{next_day} 00:00:00"
    )

    ranges = valid.withColumnRenamed("request_id", "range_id")
    tie_breaks = [F.col("time"), F.col("link").isNull().alias("no_link"), F.col("link"), F.col("vspeed"), F.col("vcount")]
    stats = metrics.link_stats(positions).select(
        "time",
        F.struct(F.col("vcount").cast("double").alias("first"), *tie_breaks).alias(LEAST_TRAFFIC),
        F.when(ranking.has_speed(F.col("vspeed")), F.struct((-F.col("vspeed")).alias("first"), *tie_breaks)).alias(HIGHEST_SPEED),
    )
    stat_ranges = ranges.where(F.col("query").isin(LEAST_TRAFFIC, HIGHEST_SPEED))
    best = best_in_ranges(stats, stat_ranges, [LEAST_TRAFFIC, HIGHEST_SPEED]).join(F.broadcast(stat_ranges), "range_id")
    asked = F.when(F.col("query") == LEAST_TRAFFIC, F.col(LEAST_TRAFFIC)).otherwise(F.col(HIGHEST_SPEED))
    single = (
        best.select(F.col("range_id").alias("request_id"), "query", F.lit(1).alias("rank"), asked.alias("row"))
        .where(F.col("row").isNotNull())
        .select("request_id", "query", "rank", "row.time", "row.link", "row.vspeed", "row.vcount")
    )

    route_ranges = ranges.where(F.col("query") == LONGEST_ROUTES)
    per_vehicle = links_in_ranges(positions, route_ranges).withColumn("query", F.lit(LONGEST_ROUTES))
    routes = ranking.top_k_per_group(
        per_vehicle.withColumnRenamed("range_id", "request_id"), "request_id", ranking.longest_routes_order(), 10
    )

    typed = {
        "time": "timestamp", "link": "string", "vspeed": "double", "vcount": "bigint",
        "name": "string", "max_distance": "bigint",
    }

    def shaped(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(
            *[
                (F.col(c) if c in present else F.lit(None)).cast(typed[c]).alias(c)
                if c in typed
                else F.col(c)
                for c in ANSWER_COLUMNS
            ]
        )

    return shaped(single).unionByName(shaped(routes))
