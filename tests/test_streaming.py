"""Streaming queries: watermark behaviour batch by batch and equality with batch answers."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from linkflow.operators.metrics import link_stats
from linkflow.plans import archive, streams
from linkflow.streaming import queries
from linkflow.streaming.replay import history, waiting_intervals
from tests.conftest import tables

BASE = dt.datetime(2024, 6, 26, 10, 0, 0)

# Six micro-batches of (seconds after 10:00:00, link, speed), made up for the test.
BATCHES = [
    [(0, "A", 10.0), (0, "A", 20.0), (0, "B", 30.0)],
    [(5, "A", 40.0)],
    [(0, "A", 60.0), (10, "A", 50.0)],
    [(0, "A", 99.0), (15, "B", 20.0)],
    [(10, "A", 30.0), (20, "B", 10.0)],
]


def _write_batches(folder):
    os.makedirs(folder)
    for i, rows in enumerate(BATCHES):
        frame = pd.DataFrame(
            {
                "time": [pd.Timestamp(BASE + dt.timedelta(seconds=s), tz="UTC") for s, _, _ in rows],
                "link": [link for _, link, _ in rows],
                "name": ["car"] * len(rows),
                "v": [v for _, _, v in rows],
            }
        )
        frame["time"] = frame["time"].astype("datetime64[us, UTC]")
        path = os.path.join(folder, f"batch-{i}.parquet")
        frame.to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _stream(spark, folder):
    return (
        spark.readStream.schema("time timestamp, link string, name string, v double")
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_append_mode_finalizes_by_watermark(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_batches(folder)
    emitted = {}

    def capture(batch, batch_id):
        emitted[batch_id] = sorted(
            ((r.time - BASE).seconds, r.link, r.vspeed, r.vcount) for r in batch.collect()
        )

    q = (
        queries.finalized_link_stats(_stream(spark, folder))
        .writeStream.outputMode("append")
        .foreachBatch(capture)
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert emitted[2] == [(0, "A", 30.0, 3), (0, "B", 30.0, 1)]
    assert emitted[3] == [(5, "A", 40.0, 1)]
    assert emitted[4] == [(10, "A", 40.0, 2)]
    assert emitted.get(5) == [(15, "B", 20.0, 1)]
    assert not emitted[0] and not emitted[1]
    dropped = [
        p["stateOperators"][0]["numRowsDroppedByWatermark"]
        for p in q.recentProgress
        if p["stateOperators"]
    ]
    assert sum(dropped) == 1


def test_complete_mode_keeps_everything(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_batches(folder)
    output = str(tmp_path / "out")
    q = queries.start_running_stats(
        _stream(spark, folder), output, str(tmp_path / "ck"), preview_rows=0
    )
    q.processAllAvailable()
    q.stop()
    got = sorted(
        ((r.time - BASE).seconds, r.link, r.vspeed, r.vcount)
        for r in queries.latest_running_stats(spark, output).collect()
    )
    assert got == [
        (0, "A", 47.25, 4), (0, "B", 30.0, 1), (5, "A", 40.0, 1),
        (10, "A", 40.0, 2), (15, "B", 20.0, 1), (20, "B", 10.0, 1),
    ]


def _multiset(df):
    return df.groupBy(*df.columns).count()


def _same_multiset(a, b):
    cols = a.columns
    left, right = _multiset(a), _multiset(b.select(*cols))
    key = [F.col(c) for c in cols] + [F.col("count")]
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_late_rows_match_spark_drop_count(spark, tmp_path):
    folder = tables("sf0.001")
    past = streams.stored_topic(spark, folder, interval=240)
    topic_folder = str(tmp_path / "topic")
    store_path = str(tmp_path / "stats")
    from linkflow.sources import topic
    from linkflow.sources.stores import link_stats_store

    def start():
        records = topic.read_records(spark, topic.record_folder(topic_folder), "subscribe", "vehicle_feed")
        return [queries.start_finalized_stats(records, link_stats_store(store_path), str(tmp_path / "ck"))]

    (q,) = streams.run_over_replay(past, topic_folder, start)
    dropped = sum(
        p["stateOperators"][0]["numRowsDroppedByWatermark"]
        for p in q.recentProgress
        if p["stateOperators"]
    )
    assert dropped == streams.late_rows(spark, folder, interval=240).count()


def test_backfill_delivers_archive_once(spark):
    folder = tables("sf0.001")
    got = streams.backfill(spark, folder, interval=14_400)
    assert _same_multiset(got, archive.read_archive(spark, folder))


def test_backfill_running_stats_equal_link_stats(spark):
    folder = tables("sf0.001")
    got = streams.backfill_running_stats(spark, folder, interval=14_400)
    want = archive.archive_link_stats(spark, folder)
    assert got.count() == want.count()
    assert got.select("time", "link", "vcount").exceptAll(want.select("time", "link", "vcount")).count() == 0


def test_stats_store_roundtrip(spark):
    folder = tables("odd")
    got = streams.stats_store_roundtrip(spark, folder)
    want = archive.stats_in_range(spark, folder)
    assert got.count() == want.count()
    assert got.select("time", "link", "vcount").exceptAll(want.select("time", "link", "vcount")).count() == 0


def test_a_failing_query_stops_the_other(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_batches(folder)

    def fail(batch, batch_id):
        if batch_id == 1:
            raise ValueError("made-up failure for the test")

    failing = (
        _stream(spark, folder).writeStream.foreachBatch(fail)
        .option("checkpointLocation", str(tmp_path / "ck1")).start()
    )
    steady = (
        _stream(spark, folder).writeStream.format("noop")
        .option("checkpointLocation", str(tmp_path / "ck2")).start()
    )
    with pytest.raises(Exception):
        queries.run_pipeline(spark, [failing, steady])
    assert not failing.isActive and not steady.isActive


def test_a_store_parses_messages_only_for_the_fields_it_uses(spark, tmp_path):
    from linkflow.sources import topic

    plans = {}

    class Store:
        def write_batch(self, batch, batch_id, run):
            for name in ("_id", "v"):
                plans[name] = batch.select(name)._jdf.queryExecution().optimizedPlan().toString()

    location = topic.record_folder(str(tmp_path / "topic"))
    topic.publish(spark.sql("SELECT '{}' value"), location, "vehicle_feed")
    queries.start_archive(topic.read_records(spark, location), Store(), str(tmp_path / "ck"), trigger={"availableNow": True}).awaitTermination()
    assert "from_json" in plans["v"] and "from_json" not in plans["_id"]


def test_restart_from_checkpoint_matches_uninterrupted_run(spark, tmp_path):
    from linkflow.sources import topic
    from linkflow.sources.stores import link_stats_store, position_archive

    folder = tables("sf0.001")
    past = streams.stored_topic(spark, folder, interval=240)

    def run(name, pieces):
        topic_folder = str(tmp_path / name / "topic")
        store = link_stats_store(str(tmp_path / name / "stats"))
        archive_store = position_archive(str(tmp_path / name / "archive"))
        checkpoints = (str(tmp_path / name / "ck-archive"), str(tmp_path / name / "ck-stats"))

        def records():
            return topic.read_records(
                spark, topic.record_folder(topic_folder), "subscribe", "vehicle_feed"
            )

        def start():
            return queries.start_pipeline(records(), records(), archive_store, store, *checkpoints)

        for first, last in pieces:
            streams.run_over_replay(past, topic_folder, start, first=first, last=last)
        return archive_store.read(spark), store.read(spark)

    straight_archive, straight_stats = run("straight", [(0, None)])
    split_archive, split_stats = run("split", [(0, 1), (2, 3), (4, None)])
    for a, b in ((straight_archive, split_archive), (straight_stats, split_stats)):
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replayed_state_has_no_more_partitions_than_an_interval_needs(spark, tmp_path, monkeypatch):
    # Made-up reports, one every ten seconds.
    time = F.timestamp_seconds(F.lit(1_719_396_000) + 10 * F.col("id"))
    value = F.to_json(F.struct(F.date_format(time, "yyyy-MM-dd HH:mm:ss").alias("time"), F.lit("a-b").alias("link"), F.lit("car").alias("name"), F.lit(9.5).alias("v")))
    records = spark.range(60).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), time.alias("msg_ts"), F.lit("vehicle_feed").alias("topic"), value.cast("binary").alias("value")
    )
    records.write.parquet(str(tmp_path / "position_messages.parquet"))
    monkeypatch.setattr(streams, "work_folder", lambda spark, purpose: str(tmp_path / purpose))
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert streams.finalized_link_stats(spark, str(tmp_path), interval=300).count() == 59
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)


def test_a_stream_sees_whole_intervals_only(spark, tmp_path):
    rows = spark.range(90, numPartitions=3).select("id", F.when(F.col("id") < 80, F.timestamp_seconds(F.col("id") % 40)).alias("time"))
    past, folder = history(rows, "time", 10), str(tmp_path / "in")
    show = waiting_intervals(past, folder, past.chunks[1:])
    seen = lambda: spark.read.schema(rows.schema).option("recursiveFileLookup", True).parquet(folder).count()
    counts = [seen()]
    for chunk in past.chunks[1:]:
        show(chunk)
        counts.append(seen())
    assert counts == [0, 20, 40, 60, 70]


def test_the_tasks_of_a_trigger_share_a_long_interval(spark, tmp_path):
    rows = spark.range(60_000, numPartitions=1).select("id", F.timestamp_seconds(F.col("id") % 10).alias("time"))
    past, folder = history(rows, "time", 10), str(tmp_path / "in")
    waiting_intervals(past, folder, past.chunks)(past.chunks[0])
    shown = spark.read.schema(rows.schema).option("recursiveFileLookup", True).parquet(folder)
    assert shown.count() == 60_000
    assert len(shown.inputFiles()) == 3
