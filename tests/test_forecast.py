"""Speed forecasts: their quality, and that they know nothing of the future."""

from pyspark.sql import functions as F

from linkflow.plans import archive, forecast
from tests.conftest import tables


def test_forecasts_beat_the_mean_of_the_morning(spark):
    folder = tables("sf0.01")
    got = forecast.speed_forecast(spark, folder).cache()
    stats = archive.archive_link_stats(spark, folder).where("link IS NOT NULL AND vspeed IS NOT NULL AND NOT isnan(vspeed)")
    noon = F.to_timestamp(F.lit("2024-06-26 12:00:00"))
    assert got.count() == stats.where(F.col("time") >= noon).count() > 1000
    assert got.where("forecast IS NULL OR isnan(forecast) OR forecast < 0").count() == 0
    mean = stats.where(F.col("time") < noon).agg(F.avg("vspeed")).first()[0]
    error = lambda guess: F.sum(F.abs(F.col("vspeed") - guess) * F.col("vcount"))
    ours, plain = got.agg(error(F.col("forecast")), error(F.lit(mean))).first()
    assert ours <= 0.9 * plain


def test_newer_speeds_change_no_forecast(spark):
    # Speeds made up for the test: one report every 50 seconds on each of two links.
    rows = spark.range(200).selectExpr("timestamp_seconds(1719388800 + 50 * (id div 2)) time", "concat('l', id % 2) link", "CAST(id * 7 % 23 AS DOUBLE) vspeed", "1L vcount")
    at = F.timestamp_seconds(F.lit(1719388800 + 3000))
    changed = rows.withColumn("vspeed", F.when(F.col("time") > at - F.expr("INTERVAL 300 SECONDS"), 99.0).otherwise(F.col("vspeed")))
    before, after = (
        {(r.time, r.link): r.forecast for r in forecast.with_forecast(df).where(F.col("time") <= at).collect()} for df in (rows, changed)
    )
    assert before == after and len(before) == 122
    assert {before[key] for key in sorted(before)[:12]} == {forecast.FIRST_GUESS}
