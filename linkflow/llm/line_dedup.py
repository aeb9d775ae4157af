"""Dropping lines that many documents share, without moving their text.

Lines become hashes, which are partitioned by range and sorted by document and
position, so that the occurrences of a line stand one after another.  What goes
back to the documents is a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)  # only then does lower() touch nothing else
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def digest(text: Column) -> list[Column]:
    """Two independent 64-bit hashes of a text; together they tell texts apart."""
    return [F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit(1), text).alias("_h2")]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines of a document to keep, for the documents that lose any: doc_id, text_hash, n_dropped, keep.

    Lines are equal if they are so without white space at the ends and without
    regard to the case of A-Z.  A line of at least ``min_length`` characters
    that at least ``min_docs`` documents hold stays in the one with the largest
    doc_id, as often as it stands there, and goes from all others.

    ``keep`` is the bitmap's run-length form: the runs of lines that stay, each
    as the number of its first line (from 0) and its length.  Apply it with
    ``kept_text``.  ``text_hash`` (``xxhash64`` of the text) tells apart rows
    that share a doc_id, which otherwise count as one document.  Rows without a
    doc_id or text take no part; other columns are ignored.

    A range ends at a hash and a document, so a line that stands in a third of
    all documents is dealt over many tasks.  Only the lines at the borders of
    ranges can be so divided, and their documents are counted across ranges.
    """
    checkpoint_root(docs.sparkSession)
    line = F.btrim("line", F.lit(WHITE))
    hashed = (
        docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_length))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
        .where(F.length(line) >= min_length)
        .select(*digest(lowered(line)), "doc_id", "text_hash", "position")
    )
    # The ranges come from a sample, which a second run might draw anew: write them down.
    ranged = (
        hashed.repartitionByRange("_h1", "_h2", F.desc("doc_id"))
        .sortWithinPartitions("_h1", "_h2", F.desc("doc_id"), "position")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    ends = ranged.groupBy("_range").agg(F.min(F.struct("_h1", "_h2")).alias("low"), F.max(F.struct("_h1", "_h2")).alias("high"))
    divided = (  # at most one line for each border between ranges
        ends.select("_range", F.explode(F.array_distinct(F.array("low", "high"))).alias("line"))
        .groupBy("line").count().where("count > 1").select("line.*")
    )
    across = (
        ranged.join(F.broadcast(divided), ["_h1", "_h2"])
        .groupBy("_h1", "_h2")
        .agg(F.countDistinct("doc_id").alias("_all_docs"), F.max("doc_id").alias("_last_doc"))
    )
    same_line = Window.partitionBy("_range", "_h1", "_h2")
    by_document = same_line.orderBy(F.desc("doc_id"))
    occurrences = (
        ranged.withColumn("_nth_doc", F.dense_rank().over(by_document))
        .withColumn("_docs", F.max("_nth_doc").over(same_line))
        .join(F.broadcast(across), ["_h1", "_h2"], "left")
    )
    first = F.coalesce(F.col("doc_id") == F.col("_last_doc"), F.col("_nth_doc") == 1)
    dropped = occurrences.where((F.coalesce("_all_docs", "_docs") >= min_docs) & ~first)
    return (
        dropped.groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("position")).alias("gone"))
        .select("doc_id", "text_hash", F.size("gone").alias("n_dropped"), _runs_between(F.col("gone")).alias("keep"))
    )


def _runs_between(gone: Column) -> Column:
    """The runs of lines between those gone; the last run has no end and gets the greatest length."""
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda at: at + 1))
    stops = F.concat(gone, F.array(F.lit(2**31 - 1)))
    runs = F.zip_with(starts, stops, lambda start, stop: F.struct(start.alias("first"), (stop - start).alias("lines")))
    return F.filter(runs, lambda run: run["lines"] > 0)


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` without the lines that the bitmap ``keep`` leaves out; whole if it is null, empty if both are."""
    lines = lines_of(text)
    kept = F.flatten(F.transform(keep, lambda run: F.slice(lines, run["first"] + 1, run["lines"])))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))


def without_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with n_lines (before), n_dropped and kept_text added; every row stays, as does its text."""
    bitmaps = keep_bitmaps(docs, min_length, min_docs).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep")
    )
    line_feeds = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return docs.join(bitmaps, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left").select(
        *docs.columns,
        (F.coalesce(line_feeds, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        kept_text(F.col("text"), F.col("_keep")).alias("kept_text"),
    )
