"""The live ingest job: archive and link statistics from a position topic.

Each query reads the topic itself: one archives every decoded message (and sets
malformed ones aside), one keeps watermarked link statistics and writes each
finalized group once, and, if asked for, one keeps a running table of all
statistics.  Each has its own checkpoint under ``checkpoint_dir``, so they
recover independently; the job blocks until all end and stops the others as
soon as one fails.

With a Kafka location the job runs until stopped.  With a record folder and
``trigger={"availableNow": True}`` it consumes what is there and ends, which
is how stored topics are caught up.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkflow import schemas
from linkflow.session import pin_utc
from linkflow.sources import topic
from linkflow.sources.stores import PartitionedStore, Store, link_stats_store, position_archive
from linkflow.streaming import queries

#: A store gets a folder for each trigger and day: once a minute makes 1,440 a day, not one for every few messages.
EVERY_MINUTE = {"processingTime": "1 minute"}


def run_live_pipeline(
    spark: SparkSession,
    location: topic.TopicLocation,
    archive: Store,
    stats: Store,
    checkpoint_dir: str,
    rejects_path: str | None = None,
    mode: str = "subscribe",
    topics: str = "vehicle_feed",
    delay: str = queries.WATERMARK_DELAY,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    running_path: str | None = None,
) -> None:
    """Run the archive and statistics queries on ``location`` until they end.

    ``archive`` and ``stats`` are folders or stores.  A batch that is retried
    after a failure changes nothing in a folder and in a store of named
    documents; other document stores append and keep it twice.

    A trigger starts every minute unless ``trigger`` says otherwise and takes at
    most ``max_per_trigger`` records of a broker, or files of a folder, so that
    a long backlog is caught up in steps of bounded size.  ``running_path`` is
    the folder for the running table, which keeps every group in memory: use it
    for finite runs.
    """
    pin_utc(spark)
    checkpoints = checkpoint_dir.rstrip("/")
    trigger = trigger or EVERY_MINUTE
    records = lambda: topic.read_records(spark, location, mode, topics, max_per_trigger=max_per_trigger)
    rejects = PartitionedStore(rejects_path, schemas.REJECTED_RECORD) if rejects_path else None
    running = queries.start_pipeline(
        records(), records(), position_archive(archive), link_stats_store(stats),
        f"{checkpoints}/archive", f"{checkpoints}/link_stats", rejects, delay, trigger,
    )
    if running_path:
        table = queries.stat_inputs(records())
        running.append(queries.start_running_stats(table, running_path, f"{checkpoints}/running", delay, name="running_stats", trigger=trigger))
    queries.run_pipeline(spark, running)
