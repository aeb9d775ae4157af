"""Streaming jobs over the stored topic and archive.

Each job replays stored history into a stream input folder in time order, one
interval per trigger, runs the streaming query on it with its own checkpoint,
and returns what the query wrote.  Against a live broker the same queries run
unchanged on ``sources.topic.kafka(...)``; only the source differs.

Replaying the topic in arrival order (``msg_ts``) reproduces what a live
statistics stream sees: late and retried records arrive after their peers and
meet the watermark as they would have.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkflow import schemas
from linkflow.functions import codec
from linkflow.functions.links import link_name
from linkflow.operators.metrics import link_stats
from linkflow.operators.ranking import has_speed
from linkflow.plans.archive import PEAK_HI, PEAK_LO
from linkflow.session import checkpoint_root, pin_utc, work_folder
from linkflow.sources import topic
from linkflow.sources.stores import PartitionedStore, link_stats_store, position_archive
from linkflow.sources.tables import read_table
from linkflow.streaming import queries, repair
from linkflow.streaming.replay import CHUNK, History, chunk_of, history, state_for_intervals, waiting_intervals

FEED_TOPIC = "vehicle_feed"
FEED_PATTERN = "vehicle_feed.*"
DELAY_SECONDS = 5
#: Seconds of arrival time that a trigger takes when a topic is replayed.
TOPIC_INTERVAL = 120
#: Seconds of event time that a trigger takes when the archive is replayed.
ARCHIVE_INTERVAL = 7200


def stored_topic(spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL) -> History:
    """The stored topic's records in the order of their arrival."""
    pin_utc(spark)
    return history(read_table(spark, tables_dir, "position_messages"), "msg_ts", interval)


def run_over_replay(
    past: History,
    input_folder: str,
    start: Callable[[], list[StreamingQuery]],
    first: int = 0,
    last: int | None = None,
    keeps_all: bool = False,
) -> list[StreamingQuery]:
    """Feed intervals ``first..last`` to ``input_folder`` and let the queries take each as a trigger.

    The queries are started after the first one is written (a file stream
    needs its folder) and stopped at the end; their checkpoints keep their
    progress for a later call.  ``keeps_all`` says that their state grows with
    the whole history and not with one interval.
    """
    chunks = past.chunks[first : None if last is None else last + 1]
    if chunks:
        show = waiting_intervals(past, input_folder, chunks)
        show(chunks[0])
    elif not past.chunks:  # the query still needs a folder to read
        past.rows.limit(0).write.mode("append").parquet(input_folder)
    with nullcontext() if keeps_all else state_for_intervals(past):
        running = start()

    def settle() -> None:
        for q in running:
            q.processAllAvailable()
            if q.exception() is not None:
                raise q.exception()

    try:
        settle()
        for chunk in chunks[1:]:
            show(chunk)
            settle()
    finally:
        for q in running:
            q.stop()
    return running


def _records(spark: SparkSession, folder: str, mode: str, topics: str) -> DataFrame:
    return topic.read_records(spark, topic.record_folder(folder), mode, topics, streaming=True)


def ingest_positions(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """Archive every record of the feed topic, decoded; return the archive."""
    past = stored_topic(spark, tables_dir, interval)
    folder, checkpoint = work_folder(spark, "topic"), work_folder(spark, "checkpoint")
    archive = position_archive(work_folder(spark, "archive"))
    rejects = PartitionedStore(work_folder(spark, "rejects"), schemas.REJECTED_RECORD)
    run_over_replay(
        past, folder,
        lambda: [queries.start_archive(
            _records(spark, folder, "subscribe", topic_name), archive, checkpoint, rejects
        )],
    )
    return archive.read(spark)


def ingest_by_pattern(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, pattern: str = FEED_PATTERN
) -> DataFrame:
    """Archive every record of every topic matching ``pattern``, with its topic."""
    past = stored_topic(spark, tables_dir, interval)
    folder, checkpoint = work_folder(spark, "topic"), work_folder(spark, "checkpoint")
    archive = PartitionedStore(work_folder(spark, "archive"), schemas.TOPIC_POSITION)
    run_over_replay(
        past, folder,
        lambda: [queries.start_archive(
            _records(spark, folder, "subscribePattern", pattern), archive, checkpoint
        )],
    )
    return archive.read(spark)


def _finalized(spark: SparkSession, tables_dir: str, interval: int, topic_name: str) -> tuple[PartitionedStore, str]:
    """The statistics store and the checkpoint that the finalized statistics leave after the whole topic."""
    past = stored_topic(spark, tables_dir, interval)
    folder, checkpoint = work_folder(spark, "topic"), work_folder(spark, "checkpoint")
    store = link_stats_store(work_folder(spark, "stats"))
    run_over_replay(
        past, folder,
        lambda: [queries.start_finalized_stats(
            _records(spark, folder, "subscribe", topic_name), store, checkpoint
        )],
    )
    return store, checkpoint


def finalized_link_stats(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """Watermarked append-mode statistics of the feed topic, each group written once."""
    store, _ = _finalized(spark, tables_dir, interval, topic_name)
    return store.read(spark)


def finish_link_stats(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """The finalized statistics completed after the topic has gone quiet, with what the watermark held back."""
    store, checkpoint = _finalized(spark, tables_dir, interval, topic_name)
    last = repair.write_held_back(spark, store, checkpoint)
    written = store.read_with_folders(spark)
    return written.select(*schemas.LINK_STAT.fieldNames(), (F.col("batch_id") == last).alias("held_back"))


def repair_link_stats(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """Correct the live statistics store from the whole topic; return the groups that lacked reports, before and after."""
    store, _ = _finalized(spark, tables_dir, interval, topic_name)
    complete = _complete_stats(spark, tables_dir, interval, topic_name).checkpoint()
    report = repair.missing_reports(complete, store, spark).checkpoint()
    repair.correct_store(spark, store, complete)
    return report


def slow_link_alerts(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """Links that the live topic shows at less than half the mean speed they have in the archive."""
    past = stored_topic(spark, tables_dir, interval)
    folder, checkpoint = work_folder(spark, "topic"), work_folder(spark, "checkpoint")
    store = PartitionedStore(work_folder(spark, "alerts"), schemas.SLOW_LINK)
    history = read_table(spark, tables_dir, "archived_positions").where(has_speed(F.col("v")) & F.col("link").isNotNull())
    # Every trigger joins these, so the archive is summed up once beforehand.
    usual = history.groupBy(link_name(F.col("link")).alias("link")).agg(F.avg("v").alias("usual_speed")).checkpoint()
    run_over_replay(
        past, folder,
        lambda: [queries.start_slow_link_alerts(_records(spark, folder, "subscribe", topic_name), usual, store, checkpoint)],
    )
    return store.read(spark)


def running_link_stats(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """Complete-mode statistics of the feed topic, printed after every trigger; the final table."""
    past = stored_topic(spark, tables_dir, interval)
    folder, checkpoint = work_folder(spark, "topic"), work_folder(spark, "checkpoint")
    output = work_folder(spark, "running")
    run_over_replay(
        past, folder,
        lambda: [queries.start_running_stats(
            queries.stat_inputs(_records(spark, folder, "subscribe", topic_name)),
            output, checkpoint,
        )],
        keeps_all=True,
    )
    return queries.latest_running_stats(spark, output)


def stream_archive_and_stats(
    spark: SparkSession, tables_dir: str, interval: int = TOPIC_INTERVAL, topic_name: str = FEED_TOPIC
) -> DataFrame:
    """Archive and finalized statistics as two concurrent queries on one topic.

    Both queries read the topic independently and keep their own checkpoints,
    so either recovers on its own.  Returns the finalized statistics.
    """
    past = stored_topic(spark, tables_dir, interval)
    folder = work_folder(spark, "topic")
    archive = position_archive(work_folder(spark, "archive"))
    store = link_stats_store(work_folder(spark, "stats"))

    def start() -> list[StreamingQuery]:
        return queries.start_pipeline(
            _records(spark, folder, "subscribe", topic_name),
            _records(spark, folder, "subscribe", topic_name),
            archive,
            store,
            work_folder(spark, "checkpoint"),
            work_folder(spark, "checkpoint"),
        )

    run_over_replay(past, folder, start)
    return store.read(spark)


def _numbered_records(spark: SparkSession, tables_dir: str, interval: int, topic_name: str) -> DataFrame:
    """The topic's records with the number of the interval in which each is replayed."""
    pin_utc(spark)
    records = read_table(spark, tables_dir, "position_messages").where(F.col("topic") == topic_name)
    return records.withColumn(CHUNK, chunk_of(F.col("msg_ts"), interval))


def _watermarks(times: DataFrame, delay_seconds: int) -> DataFrame:
    """For each interval the watermark that the ones before it left, and the one after all of them."""
    per_chunk = times.groupBy(CHUNK).agg(F.max("time").alias("chunk_max"))
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    mark = lambda latest: F.timestamp_add("SECOND", F.lit(-delay_seconds), latest)
    return per_chunk.select(
        CHUNK,
        mark(F.max("chunk_max").over(earlier)).alias("watermark"),
        mark(F.max("chunk_max").over(Window.partitionBy())).alias("final_watermark"),
    )


def _complete_stats(
    spark: SparkSession, tables_dir: str, interval: int, topic_name: str, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Statistics of all records with a time; ``missed`` of them the stream dropped as late or never finalized."""
    checkpoint_root(spark)
    records = _numbered_records(spark, tables_dir, interval, topic_name)
    reports = codec.decode_messages(records, "value", keep=[CHUNK], schema=schemas.STAT_INPUT).where(F.col("time").isNotNull())
    # Messages are decoded once: the watermarks come from the intervals' groups, too.
    parts = reports.groupBy(CHUNK, "time", "link").agg(
        F.sum("v").alias("total"), F.count("v").alias("speeds"), F.count("name").alias("vcount"), F.count("*").alias("reports")
    ).checkpoint()
    late = F.coalesce(F.col("time") <= F.col("watermark"), F.lit(False))
    marked = parts.join(F.broadcast(_watermarks(parts, delay_seconds)), CHUNK)
    return marked.groupBy("time", "link").agg(
        F.try_divide(F.sum("total"), F.sum("speeds")).alias("vspeed"),
        F.sum("vcount").alias("vcount"),
        F.sum(F.when(late | (F.col("time") > F.col("final_watermark")), F.col("reports")).otherwise(0)).alias("missed"),
    )


def late_rows(
    spark: SparkSession,
    tables_dir: str,
    interval: int = TOPIC_INTERVAL,
    topic_name: str = FEED_TOPIC,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Feed records the finalized statistics drop as too late, with the watermark that dropped them.

    Batches are the arrival-ordered chunks of the replay.  A batch drops rows
    whose time is at or before the watermark left by the previous batches:
    the largest event time seen so far minus the delay.  Per-chunk maxima
    (a row for each interval) are combined with a running max and broadcast back.
    Only the ``time`` key is parsed for every record; the few late records are
    then decoded in full.
    """
    records = _numbered_records(spark, tables_dir, interval, topic_name)
    times = codec.decode_messages(
        records, "value", keep=queries.RECORD_KEY + [CHUNK, "value"], schema=schemas.EVENT_TIME
    )
    marks = _watermarks(times, delay_seconds)
    late = times.join(F.broadcast(marks), CHUNK).where(F.col("time") <= F.col("watermark"))
    decoded = codec.decode_messages(
        late.drop("time"), "value", keep=queries.RECORD_KEY + ["watermark", CHUNK],
        schema=schemas.STAT_INPUT,
    )
    return decoded.select(
        *queries.RECORD_KEY, "time", "link", "name", "v", "watermark", F.col(CHUNK).alias("batch")
    )


def stored_archive(spark: SparkSession, tables_dir: str, interval: int = ARCHIVE_INTERVAL) -> History:
    """Archived positions (without the store id) in the order of their times, null times last."""
    pin_utc(spark)
    positions = read_table(spark, tables_dir, "archived_positions").select(*schemas.POSITION_FIELDS)
    return history(positions, "time", interval)


def backfill(spark: SparkSession, tables_dir: str, interval: int = ARCHIVE_INTERVAL) -> DataFrame:
    """Replay the archive as a stream in ascending time order; return what the stream delivered."""
    past = stored_archive(spark, tables_dir, interval)
    folder, checkpoint, output = (
        work_folder(spark, "backfill"), work_folder(spark, "checkpoint"), work_folder(spark, "replayed")
    )

    def start() -> list[StreamingQuery]:
        stream = spark.readStream.schema(schemas.POSITION).parquet(folder, recursiveFileLookup=True)
        return [
            stream.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .start(output)
        ]

    run_over_replay(past, folder, start)
    return spark.read.schema(schemas.POSITION).parquet(output)


def backfill_running_stats(spark: SparkSession, tables_dir: str, interval: int = ARCHIVE_INTERVAL) -> DataFrame:
    """Complete-mode statistics over the archive replayed in time order; the final table."""
    past = stored_archive(spark, tables_dir, interval)
    folder, checkpoint, output = (
        work_folder(spark, "backfill"), work_folder(spark, "checkpoint"), work_folder(spark, "running")
    )

    def start() -> list[StreamingQuery]:
        stream = spark.readStream.schema(schemas.POSITION).parquet(folder, recursiveFileLookup=True)
        return [queries.start_running_stats(stream, output, checkpoint, preview_rows=0)]

    run_over_replay(past, folder, start, keeps_all=True)
    return queries.latest_running_stats(spark, output)


def stats_store_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    batches: int = 4,
    lo: str = PEAK_LO,
    hi: str = PEAK_HI,
) -> DataFrame:
    """Append the archive's link statistics to an empty store in batches; read a range back."""
    pin_utc(spark)
    positions = read_table(spark, tables_dir, "archived_positions").select(*schemas.POSITION_FIELDS)
    stats = link_stats(positions).withColumn(
        "_batch", F.pmod(F.xxhash64("time", "link"), F.lit(batches)).cast("int")
    )
    staging = work_folder(spark, "stats-staging")
    stats.write.partitionBy("_batch").parquet(staging)
    staged = spark.read.schema(
        T.StructType(schemas.LINK_STAT.fields + [T.StructField("_batch", T.IntegerType())])
    ).parquet(staging)
    store = link_stats_store(work_folder(spark, "stats"))
    for batch_id in range(batches):
        store.write_batch(staged.where(F.col("_batch") == batch_id).drop("_batch"), batch_id)
    return store.read(spark, lo, hi)
