"""File topics: subscriptions, publishing and reading back."""

import json

from linkflow.sources import topic
from tests.conftest import tables

RECORDS = [
    ("vehicle_feed", 0, 0), ("vehicle_feed", 1, 0), ("vehicle_feed_test", 0, 0),
    ("other", 0, 0), ("vehicle_feedX", 2, 5),
]


def _records(spark):
    return spark.createDataFrame(
        [(t, p, o, None, b"{}") for t, p, o in RECORDS],
        "topic string, msg_partition int, msg_offset long, msg_ts timestamp, value binary",
    )


def _selected(spark, mode, topics):
    df = _records(spark).where(topic.subscription_filter(mode, topics))
    return sorted((r.topic, r.msg_partition) for r in df.collect())


def test_subscription_modes(spark):
    assert _selected(spark, "subscribe", "vehicle_feed") == [("vehicle_feed", 0), ("vehicle_feed", 1)]
    assert _selected(spark, "subscribe", "vehicle_feed, other") == [
        ("other", 0), ("vehicle_feed", 0), ("vehicle_feed", 1)
    ]
    assert _selected(spark, "subscribePattern", "vehicle_feed.*") == [
        ("vehicle_feed", 0), ("vehicle_feed", 1), ("vehicle_feedX", 2), ("vehicle_feed_test", 0)
    ]
    assert _selected(spark, "subscribePattern", "vehicle_feed_t.st") == [("vehicle_feed_test", 0)]
    assert _selected(spark, "assign", json.dumps({"vehicle_feed": [1], "other": [0]})) == [
        ("other", 0), ("vehicle_feed", 1)
    ]


def test_publish_and_read_back_every_value(spark, tmp_path):
    folder = tables("odd")
    stored = topic.read_records(
        spark, topic.record_folder(f"{folder}/position_messages.parquet"), streaming=False
    ).select("value")
    target = topic.record_folder(str(tmp_path / "copy"))
    topic.publish(stored, target, "copy")
    back = topic.read_records(spark, target, "subscribe", "copy", streaming=False).select("value")
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
