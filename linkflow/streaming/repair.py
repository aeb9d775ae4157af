"""Completing and correcting the statistics store after a stream has run.

A statistics stream leaves two gaps.  Groups later than its final watermark stay
in its state until newer messages release them; ``write_held_back`` takes them
from there.  Records that came after their group was written are dropped;
``correct_store`` puts right what they would have changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.sources.stores import PARTITIONS, PartitionedStore, run_id

#: The run under which corrections add groups that the store lacked.
REPAIR_RUN = "repair"


def stats_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The link statistics in a stopped stream's state, as of its last trigger.

    For running statistics that is the whole table, for finalized ones the
    groups that the watermark hasn't released.
    """
    state = spark.read.format("statestore").load(checkpoint)
    sums = state.select("key.time", "key.link", "value.*").toDF("time", "link", "total", "speeds", "vcount")
    return sums.select("time", "link", F.try_divide("total", "speeds").alias("vspeed"), "vcount")


def write_held_back(spark: SparkSession, store: PartitionedStore, checkpoint: str) -> int:
    """Write the groups that a stopped statistics stream still holds; return their batch id.

    For a topic that has gone quiet: the groups become final without a newer
    message, so the stream must not go on from ``checkpoint``, which would write
    them again.  Doing this twice changes nothing.
    """
    last = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
    store.write_batch(stats_in_state(spark, checkpoint), last + 1, run_id(checkpoint))
    return last + 1


def _alike(a: str, b: str) -> Column:
    """Equal means, apart from the order in which their speeds were added up."""
    near = F.abs(F.col(a) - F.col(b)) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(a))
    return F.col(a).eqNullSafe(F.col(b)) | F.coalesce(near, F.lit(False))


def correct_store(spark: SparkSession, store: PartitionedStore, complete: DataFrame) -> None:
    """Make the store equal to ``complete``: one row for each (time, link), each with a time.

    Only folders with a wrong row are written anew, and groups that the store
    lacks go to a folder of their own.  A second call finds nothing to do.  The
    corrected rows are written down before they replace any, so a failure in
    between costs nothing but another call.  No stream may write meanwhile.
    """
    right = complete.select("time", "link", F.col("vspeed").alias("right_vspeed"), F.col("vcount").alias("right_vcount"))
    stored = store.read_with_folders(spark)
    same_group = stored["time"].eqNullSafe(right["time"]) & stored["link"].eqNullSafe(right["link"])
    fields = [F.col("right_vspeed").alias("vspeed"), F.col("right_vcount").alias("vcount")]
    both = stored.join(right, same_group).select(stored["*"], "right_vspeed", "right_vcount")
    wrong = both.where((F.col("vcount") != F.col("right_vcount")) | ~_alike("vspeed", "right_vspeed"))
    folders = wrong.select(*PARTITIONS).distinct()
    rewritten = both.join(folders, PARTITIONS, "left_semi").select("time", "link", *fields, *PARTITIONS)
    earlier = stored.where(F.col("run") == REPAIR_RUN).agg(F.max("batch_id")).first()[0]
    added = right.join(stored, same_group, "left_anti").select("time", "link", *fields)
    added = store.with_folders(added, 0 if earlier is None else earlier + 1, REPAIR_RUN)
    store.replace_folders(rewritten.unionByName(added).checkpoint())


def missing_reports(complete: DataFrame, store: PartitionedStore, spark: SparkSession) -> DataFrame:
    """The groups of ``complete`` (link statistics with ``missed`` reports) that lack any, with what is stored."""
    names = schemas.LINK_STAT.fieldNames()
    stored = store.read(spark).toDF(*(f"stored_{name}" for name in names))
    same_group = F.col("time").eqNullSafe(F.col("stored_time")) & F.col("link").eqNullSafe(F.col("stored_link"))
    return complete.where("missed > 0").join(stored, same_group, "left").select(
        "time", "link", "stored_vspeed", "stored_vcount", "vspeed", "vcount", "missed"
    )
