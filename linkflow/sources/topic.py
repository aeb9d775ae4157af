"""The position topic: Kafka, or a folder of record files with the same columns.

Records carry ``topic, msg_partition, msg_offset, msg_ts, value``.  Kafka's own
columns (``partition``, ``offset``, ``timestamp``) are renamed to these at the
edge, so everything downstream is the same for both transports.

A *file topic* is a folder of Parquet record files.  Publishing appends new
files; reading as a stream consumes them in file modification order, a few
files per trigger.  It stands in for a broker wherever none is available and
is how stored history is replayed.

Subscriptions follow Kafka's three modes: ``subscribe`` (comma-separated
names), ``subscribePattern`` (a regular expression over the whole topic name)
and ``assign`` (a JSON object of topic to partitions).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schemas

RECORD_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_ts", "value"]


@dataclass(frozen=True)
class TopicLocation:
    """Where records live: Kafka servers or a record folder (or file)."""

    address: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.fmt == "kafka"


def kafka(servers: str, **options: str) -> TopicLocation:
    return TopicLocation(servers, "kafka", dict(options))


def record_folder(path: str) -> TopicLocation:
    return TopicLocation(path, "parquet")


def subscription_filter(mode: str, topics: str) -> Column:
    """The records a Kafka-style subscription selects, for a file topic."""
    topic = F.col("topic")
    if mode == "subscribe":
        return topic.isin([t.strip() for t in topics.split(",") if t.strip()])
    if mode == "subscribePattern":
        return topic.rlike(f"^(?:{topics})$")
    if mode == "assign":
        wanted = json.loads(topics)
        cond = F.lit(False)
        for name, parts in wanted.items():
            cond = cond | ((topic == name) & F.col("msg_partition").isin(list(parts)))
        return cond
    raise ValueError(f"unknown subscription mode {mode!r}")


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        "value",
    )


def read_records(
    spark: SparkSession,
    location: TopicLocation,
    mode: str = "subscribe",
    topics: str = "vehicle_feed",
    streaming: bool = True,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the subscribed topics from the earliest offset, as a stream or a batch.

    A trigger takes at most ``max_per_trigger`` records of a broker, or files of a folder.
    """
    if location.is_kafka:
        reader = spark.readStream if streaming else spark.read
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", location.address)
            .option(mode, topics)
            .option("startingOffsets", "earliest")
            .options(**location.options)
            .load()
        )
        return _from_kafka(df)
    if streaming:
        reader = spark.readStream.schema(schemas.TOPIC_RECORD).option("recursiveFileLookup", True)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    else:
        reader = spark.read.schema(schemas.TOPIC_RECORD)
    df = reader.options(**location.options).format(location.fmt).load(location.address)
    return df.where(subscription_filter(mode, topics)).select(*RECORD_COLUMNS)


def create(spark: SparkSession, location: TopicLocation) -> None:
    """Make sure that a file topic can be read before anything is published; Kafka needs nothing."""
    if not location.is_kafka:
        append_records(spark.createDataFrame([], schemas.TOPIC_RECORD), location)


def _next_offset(spark: SparkSession, location: TopicLocation) -> int:
    """An offset above all that a file topic has given out."""
    try:
        records = spark.read.schema(schemas.TOPIC_RECORD).format(location.fmt).load(location.address)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = records.agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else last + 1


def publish(
    values: DataFrame, location: TopicLocation, topic: str, order_col: str | None = None
) -> None:
    """Send every row's ``value`` as one keyless record of ``topic``.

    With ``order_col``, each partition's records are sent in its order.  Kafka
    assigns partitions and offsets itself and its writer flushes and checks
    delivery.  A file topic numbers records by Spark partition and an increasing
    id that goes on from the publish before, so topic, partition and offset
    identify a record.
    """
    if order_col:
        values = values.sortWithinPartitions(order_col)
    if location.is_kafka:
        (
            values.select(F.col("value").cast("binary").alias("value"))
            .withColumn("topic", F.lit(topic))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", location.address)
            .options(**location.options)
            .save()
        )
        return
    first = _next_offset(values.sparkSession, location)
    (
        values.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("msg_partition"),
            (F.monotonically_increasing_id() + F.lit(first).cast("bigint")).alias("msg_offset"),
            F.current_timestamp().alias("msg_ts"),
            F.col("value").cast("binary").alias("value"),
        )
        .write.mode("append")
        .format(location.fmt)
        .save(location.address)
    )


def append_records(records: DataFrame, location: TopicLocation) -> None:
    """Append already-formed records (with their topic coordinates) to a file topic."""
    records.select(*RECORD_COLUMNS).write.mode("append").format(location.fmt).save(
        location.address
    )
