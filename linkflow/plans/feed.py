"""The feed: from a trajectory CSV to position messages on a topic.

The feed reads the simulator's CSV (columns bound by header name), keeps the
reports it sends (moving, in a slot, slot within the first tenth of the
timeline), encodes each as one keyless JSON message stamped with its slot
time and publishes them slot by slot in ascending order.  Ordering is kept by
publishing time-ordered chunks one after another; a chunk is written in
parallel, each file in order of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow import schemas
from linkflow.functions import codec
from linkflow.operators import prepare
from linkflow.plans.trajectories import FEED_ANCHOR, SLOT_SECONDS
from linkflow.session import pin_utc, work_folder
from linkflow.sources import topic
from linkflow.sources.trajectories import read_trajectories
from linkflow.streaming.replay import history, replay, written_by_interval

FEED_TOPIC = "vehicle_feed"
#: Seconds of event time that are published at a time.
FEED_INTERVAL = 300


def publish_feed(
    spark: SparkSession,
    rows: DataFrame,
    location: topic.TopicLocation,
    topic_name: str = FEED_TOPIC,
    anchor: str = FEED_ANCHOR,
    width: int = SLOT_SECONDS,
    percent: float = prepare.FEED_SHARE_PERCENT,
    interval: int = FEED_INTERVAL,
) -> None:
    """Publish one message per sent report of a trajectory log, in ascending slot order."""
    pin_utc(spark)
    sent = prepare.feed_rows(rows, anchor, width, percent)
    messages = sent.select("time", codec.encode_messages(sent).alias("value"))
    topic.create(spark, location)
    past = history(written_by_interval(spark, messages, "time", interval), "time", interval)
    replay(past, lambda rows: topic.publish(rows, location, topic_name, order_col="time"))


def read_feed(
    spark: SparkSession, location: topic.TopicLocation, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """The feed topic's messages read back from the earliest offset, fields as sent."""
    records = topic.read_records(spark, location, "subscribe", topic_name, streaming=False)
    decoded = codec.decode_messages(records, "value", schema=schemas.FEED_MESSAGE)
    return decoded.select(*schemas.FEED_MESSAGE.fieldNames())


def feed_trajectories(spark: SparkSession, csv_path: str, topic_name: str = FEED_TOPIC) -> DataFrame:
    """Publish a trajectory CSV to a fresh topic and return the messages as read back."""
    location = topic.record_folder(work_folder(spark, "topic"))
    publish_feed(spark, read_trajectories(spark, csv_path), location, topic_name)
    return read_feed(spark, location, topic_name)
