"""The streaming queries: archive, finalized statistics, running statistics.

* The **archive** query decodes every record and appends it to the position
  archive; records the schema cannot read in full also go to a rejects store
  with their payload.  Nothing is dropped or de-duplicated.
* The **finalized statistics** query keeps mean speed and report count per
  (time, link) under an event-time watermark in append mode: each group is
  written once, when the watermark passes its time, and rows older than the
  watermark are dropped.  Rows without a time can never be finalized; they
  are filtered before the aggregation so state stays bounded.
* The **running statistics** query keeps the same aggregate in complete mode
  and re-emits the whole table after every trigger (monitoring of short or
  finite runs only: complete mode never evicts state).

Every query has its own checkpoint, so each can be stopped and restarted
without losing or repeating output.  Parquet store writers are idempotent per
batch id; connector-backed stores append (at-least-once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkflow import schemas
from linkflow.functions import codec
from linkflow.functions.links import link_name
from linkflow.operators.metrics import link_stats
from linkflow.operators.ranking import has_speed
from linkflow.sources.preview import preview
from linkflow.sources.stores import PartitionedStore, Store, run_id

WATERMARK_DELAY = "5 seconds"
RECORD_KEY = ["topic", "msg_partition", "msg_offset"]


def decoded_positions(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode topic records into position rows, with a malformed flag and the payload."""
    keep = list(keep or [])
    with_text = records.withColumn("payload", codec.message_text(F.col("value")))
    return codec.decode_messages(
        with_text, "value", keep=keep + ["payload"], flag_col="malformed"
    )


def _preview_callback(rows: int, title: str):
    def show(batch: DataFrame, batch_id: int) -> None:
        preview(batch, rows, f"{title} {batch_id}")

    return show


def on_batch(*callbacks):
    """One ``foreachBatch`` function running several batch actions on a persisted batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if len(callbacks) > 1:
            batch.persist()
        try:
            for callback in callbacks:
                callback(batch, batch_id)
        finally:
            if len(callbacks) > 1:
                batch.unpersist()

    return run


def start_archive(
    records: DataFrame,
    archive: Store,
    checkpoint: str,
    rejects: PartitionedStore | None = None,
    name: str | None = None,
    preview_rows: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every decoded record to the archive (and flagged ones to ``rejects``).

    The archive keeps the columns of its schema: the ten position fields, the
    topic where the archive spans several topics, and ``_id`` where documents
    are named after their records.
    """
    run = run_id(checkpoint)

    def write_archive(batch: DataFrame, batch_id: int) -> None:
        archive.write_batch(batch, batch_id, run)

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.where(F.col("malformed")).select(*rejects.schema.fieldNames())
        rejects.write_batch(flagged, batch_id, run)

    callbacks = [write_archive] + ([write_rejects] if rejects is not None else [])
    if preview_rows:
        callbacks.append(_preview_callback(preview_rows, "archived batch"))
    handle = on_batch(*callbacks)

    # Spark computes all columns of a stream's batch for each use. Decoded in here, messages are parsed only where fields are used.
    def decode_and_handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_positions(batch, [*RECORD_KEY, "msg_ts"]).withColumn("_id", F.concat_ws("/", *RECORD_KEY))
        handle(decoded, batch_id)

    writer = records.writeStream.foreachBatch(decode_and_handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stat_inputs(records: DataFrame) -> DataFrame:
    """Decode only the four fields link statistics use (time, link, name, v)."""
    return codec.decode_messages(records, "value", schema=schemas.STAT_INPUT)


def finalized_link_stats(decoded: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming link statistics that Spark finalizes by the event-time watermark."""
    # Behind the watermark, where Spark leaves it: before it, the condition would have each message parsed twice.
    timed = decoded.withWatermark("time", delay).where(F.col("time").isNotNull())
    return link_stats(timed)


def start_finalized_stats(
    records: DataFrame,
    store: Store,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    name: str | None = None,
    preview_rows: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each finalized (time, link) statistic once to the statistics store."""
    name_of = F.concat(F.unix_micros("time"), F.coalesce(F.concat(F.lit("/"), F.col("link")), F.lit("")))
    stats = finalized_link_stats(stat_inputs(records), delay).withColumn("_id", name_of)
    callbacks = [store.writer(run_id(checkpoint))]
    if preview_rows:
        callbacks.append(_preview_callback(preview_rows, "finalized statistics"))
    writer = (
        stats.writeStream.outputMode("append")
        .foreachBatch(on_batch(*callbacks))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def slow_links(stats: DataFrame, usual: DataFrame, share: float = 0.5) -> DataFrame:
    """Statistics whose speed is below ``share`` of the link's usual one; ``usual`` has link and usual_speed.

    Links match without regard to case and outer spaces.  A statistic without a
    speed or of a link that has no usual speed is never slow.
    """
    known = usual.select(link_name(F.col("link")).alias("known_link"), "usual_speed")
    slow = F.round("vspeed", 6) < F.round(F.col("usual_speed") * share, 6)
    judged = stats.where(has_speed(F.col("vspeed"))).join(known, link_name(F.col("link")) == F.col("known_link"))
    return judged.where(slow).drop("known_link")


def start_slow_link_alerts(
    records: DataFrame,
    usual: DataFrame,
    store: Store,
    checkpoint: str,
    share: float = 0.5,
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Judge each finalized statistic once against the usual speeds and write the slow ones to ``store``."""
    alerts = slow_links(finalized_link_stats(stat_inputs(records), delay), usual, share)
    writer = alerts.writeStream.outputMode("append").foreachBatch(store.writer(run_id(checkpoint)))
    writer = writer.option("checkpointLocation", checkpoint).queryName("slow_links")
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_running_stats(
    positions: DataFrame,
    output: str,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    preview_rows: int = 20,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the complete statistics table; write it under ``output`` and print it per trigger.

    Two copies take turns: each trigger's table replaces the one before the
    last, so a reader always finds a whole table and the folder doesn't grow
    with the triggers.  ``latest_running_stats`` reads the newer copy.
    """
    stats = link_stats(positions.withWatermark("time", delay))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumns({"batch_id": F.lit(int(batch_id)).cast("bigint"), "copy": F.lit(batch_id % 2)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("copy")
            .parquet(output)
        )

    def show(batch: DataFrame, batch_id: int) -> None:
        preview(batch, preview_rows, f"running link statistics after trigger {batch_id}")

    callbacks = [publish] + ([show] if preview_rows else [])
    writer = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(on_batch(*callbacks))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_running_stats(spark: SparkSession, output: str) -> DataFrame:
    """The statistics table of the newest trigger written by ``start_running_stats``."""
    full = spark.read.schema(
        T.StructType(schemas.LINK_STAT.fields + [T.StructField("batch_id", T.LongType())])
    ).parquet(output)
    newest = full.select(F.max("batch_id")).scalar()
    return full.where(F.col("batch_id") == newest).select(*schemas.LINK_STAT.fieldNames())


def await_queries(
    spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0
) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error.

    Only the given queries are watched (the session's termination record may
    hold other, older queries).
    """
    try:
        while True:
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def start_pipeline(
    archive_records: DataFrame,
    stats_records: DataFrame,
    archive: Store,
    stats: Store,
    archive_checkpoint: str,
    stats_checkpoint: str,
    rejects: PartitionedStore | None = None,
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the archive and the finalized statistics as two queries on one topic.

    Each query reads the topic itself and has its own checkpoint, so either can
    fail and recover without the other.
    """
    return [
        start_archive(
            archive_records, archive, archive_checkpoint, rejects, name="archive", trigger=trigger
        ),
        start_finalized_stats(
            stats_records, stats, stats_checkpoint, delay, name="link_stats", trigger=trigger
        ),
    ]


def run_pipeline(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block on running queries until all end; a failure stops the others and is raised."""
    await_queries(spark, queries)
