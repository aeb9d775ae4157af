"""Forecasting the mean speed on each link a few minutes ahead.

A link's next speed is near its latest ones, and with few of those near what is
usual there; a link that is hardly known moves like all others.  Each level
fills in for the one above by a fixed weight, in reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions.instants import to_utc
from linkflow.operators.ranking import has_speed
from linkflow.plans.archive import archive_link_stats

NOON = "2024-06-26 12:00:00"
#: Seconds between the newest statistic that a forecast may know and the time it is for.
AHEAD = 300
#: How many periods of that length count as recent.
RECENT = 6
#: Reports that the usual speed of a link, and the one of all links, weigh as much as.
USUAL_WEIGHT, OVERALL_WEIGHT = 5.0, 5.0
#: Where nothing is known at all, in m/s.
FIRST_GUESS = 10.0


def with_forecast(stats: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Link statistics (time and link not null, a speed in each) with ``forecast``, from those at least ``ahead`` seconds older.

    Statistics are summed up for periods of ``ahead`` seconds, and a forecast
    uses the periods up to the last but one.  So what is sorted for a link are
    its periods, however many reports it has.
    """
    numbered = stats.withColumn("period", F.floor(F.unix_seconds("time") / ahead))
    weight = F.greatest(F.col("vcount"), F.lit(1))
    per_link = numbered.groupBy("link", "period").agg(F.sum(F.col("vspeed") * weight).alias("speeds"), F.sum(weight).alias("reports"))
    earlier = Window.orderBy("period").rangeBetween(Window.unboundedPreceding, -2)  # a row for each period
    overall = per_link.groupBy("period").agg(F.sum("speeds").alias("speeds"), F.sum("reports").alias("reports")).select(
        "period", F.coalesce(F.try_divide(F.sum("speeds").over(earlier), F.sum("reports").over(earlier)), F.lit(FIRST_GUESS)).alias("overall")
    )
    of_link = Window.partitionBy("link").orderBy("period")
    over = lambda name, first: F.coalesce(F.sum(name).over(of_link.rangeBetween(first, -2)), F.lit(0))
    always, lately = Window.unboundedPreceding, -1 - RECENT
    known = (
        per_link.select("link", "period", *(over(name, first).alias(f"{name}_{since}") for name in ("speeds", "reports") for since, first in (("always", always), ("lately", lately))))
        .join(F.broadcast(overall), "period")
        .withColumn("usual", (F.col("speeds_always") + OVERALL_WEIGHT * F.col("overall")) / (F.col("reports_always") + OVERALL_WEIGHT))
        .select("link", "period", ((F.col("speeds_lately") + USUAL_WEIGHT * F.col("usual")) / (F.col("reports_lately") + USUAL_WEIGHT)).alias("forecast"))
    )
    return numbered.join(known, ["link", "period"]).select(*stats.columns, F.greatest("forecast", F.lit(0.0)).alias("forecast"))


def speed_forecast(spark: SparkSession, tables_dir: str, since: str | dt.datetime = NOON) -> DataFrame:
    """The archive's link statistics from ``since`` on, each with the speed that was to be expected five minutes before."""
    stats = archive_link_stats(spark, tables_dir).where(F.col("time").isNotNull() & F.col("link").isNotNull() & has_speed(F.col("vspeed")))
    return with_forecast(stats).where(F.col("time") >= F.lit(to_utc(since)))
