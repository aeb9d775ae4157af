"""Estimated vehicles per link and alerts of slow links against exact answers."""

from pyspark.sql import functions as F

from linkflow.plans import sketches, streams
from linkflow.streaming import queries
from tests.conftest import tables


def exact(positions, *by):
    return {tuple(row[:-1]): row[-1] for row in positions.where("time IS NOT NULL AND link IS NOT NULL").groupBy(*by).agg(F.countDistinct("name").alias("n")).where("n > 0").collect()}


def test_vehicles_per_day_and_link(spark):
    folder = tables("odd")
    positions = spark.read.parquet(f"{folder}/archived_positions.parquet").withColumn("day", F.to_date("time"))
    want = exact(positions, "day", "link")
    got = {tuple(row[:2]): row[2] for row in sketches.daily_link_vehicles(spark, folder).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(abs(got[at] - n) <= max(1, 0.05 * n) for at, n in want.items())


def test_a_later_hour_is_added_alone(spark, tmp_path):
    # Made-up reports: 3,000 vehicles an hour, a third of them in the next hour, too.
    reports = spark.range(6000).selectExpr("timestamp_seconds(1719388800 + 3600 * (id div 3000)) time", "'a' link", "CAST(id % 3000 + 2000 * (id div 3000) AS STRING) name")
    path = str(tmp_path / "sketches")
    for hour in (0, 1, 1):
        sketches.store_hourly_sketches(reports.where(F.hour("time") == 8 + hour), path)
    hours = {row.hour.hour: row.vehicles_est for row in sketches.vehicles_per_link(spark, path, by=F.col("hour")).collect()}
    assert hours.keys() == {8, 9} and all(abs(n - 3000) < 150 for n in hours.values())
    assert abs(sketches.vehicles_per_link(spark, path).first().vehicles_est - 5000) < 250
    assert abs(sketches.vehicles_per_link(spark, path, lo="2024-06-26 09:00:00", hi="2024-06-26 10:00:00").first().vehicles_est - 3000) < 150


def test_slow_links(spark):
    # Speeds made up for the test.
    stats = spark.createDataFrame([("a", 4.9), (" A", 5.0), ("b", 1.0), (None, 1.0), ("a", None), ("a", float("nan"))], "link string, vspeed double")
    usual = spark.createDataFrame([("A ", 10.0), ("c", 99.0), (None, 50.0)], "link string, usual_speed double")
    assert [tuple(row) for row in queries.slow_links(stats, usual).collect()] == [("a", 4.9, 10.0)]


def test_alerts_of_a_topic_are_its_slow_finalized_statistics(spark):
    folder = tables("sf0.001")
    history = spark.read.parquet(f"{folder}/archived_positions.parquet").where("v IS NOT NULL AND NOT isnan(v) AND link IS NOT NULL")
    usual = history.groupBy(F.lower(F.trim("link")).alias("link")).agg(F.avg("v").alias("usual_speed"))
    want = queries.slow_links(streams.finalized_link_stats(spark, folder, interval=600), usual)
    got = streams.slow_link_alerts(spark, folder, interval=600)
    assert got.count() == want.count() > 0
    assert got.select("time", "link", "vcount").exceptAll(want.select("time", "link", "vcount")).count() == 0
