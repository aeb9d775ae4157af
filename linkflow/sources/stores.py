"""The position archive and the link-statistics store.

Both are Parquet folders partitioned by UTC ``day`` of the event time, by the
stream ``run`` that wrote them and by micro-batch id.  Readers with a time
range add day bounds, so Spark prunes whole day folders before it even looks
at row-group statistics.

Writers are ``foreachBatch`` callbacks.  ``foreachBatch`` is at-least-once:
after a failure between the write and the commit, Spark delivers the same
batch again under the same id.  Each batch therefore overwrites exactly its
own (day, run, batch) partitions (dynamic partition overwrite), so a replayed
batch leaves the store unchanged.  Batch ids restart with a new checkpoint,
so each writer is bound to a run id derived from its checkpoint.

A batch can also come back under another id, as after a lost checkpoint.  Where
that matters, documents are named after what they hold: ``NamedDocuments``
stores each name once, whatever batch brings it.

Stores behind any Spark connector (a document database such as MongoDB,
JSON files, ...) are supported as a plain ``format`` plus options; such
stores are append-only and therefore at-least-once, unless the connector
replaces documents by their ``_id``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow import schemas
from linkflow.functions.instants import to_utc, utc_day
from linkflow.operators.ranges import in_half_open_range, in_open_range

PARTITIONS = ["day", "run", "batch_id"]
_PARTITION_FIELDS = [
    T.StructField("day", T.DateType()),
    T.StructField("run", T.StringType()),
    T.StructField("batch_id", T.LongType()),
]


def run_id(checkpoint: str) -> str:
    """A short, stable id for the stream run that owns ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


class PartitionedStore:
    """A Parquet folder of records partitioned by day, run and batch."""

    def __init__(self, path: str, schema: T.StructType, time_col: str = "time"):
        self.path = path.rstrip("/")
        self.schema = schema
        self.time_col = time_col

    def write_batch(self, batch: DataFrame, batch_id: int, run: str = "batch") -> None:
        """Write one micro-batch; writing the same batch again replaces it."""
        self.replace_folders(self.with_folders(batch, batch_id, run))

    def with_folders(self, rows: DataFrame, batch_id: int, run: str) -> DataFrame:
        """``rows`` with the day, run and batch whose folder each belongs to."""
        return rows.select(*self.schema.fieldNames()).select(
            "*",
            utc_day(F.col(self.time_col)).alias("day"),
            F.lit(run).alias("run"),
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
        )

    def replace_folders(self, rows: DataFrame) -> None:
        """Write ``rows`` in place of all that their folders hold; other folders stay."""
        # INT96, Spark's default, carries no row-group statistics, so time
        # filters could not skip row groups; microsecond INT64 timestamps can.
        rows.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITIONS)
            .parquet(self.path)
        )

    def writer(self, run: str):
        """A ``foreachBatch`` callback bound to one stream run."""

        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, batch_id, run)

        return write

    def read(
        self,
        spark: SparkSession,
        lo: str | dt.datetime | None = None,
        hi: str | dt.datetime | None = None,
        include_lo: bool = False,
    ) -> DataFrame:
        """The stored records; with bounds, those with ``lo < time < hi``.

        With ``include_lo`` the range is ``lo <= time < hi``.  Day folders
        outside the bounds are pruned before any file is opened.
        """
        df = self.read_with_folders(spark)
        if lo is not None and hi is not None:
            lo_day, hi_day = to_utc(lo).date(), to_utc(hi).date()
            in_days = df.where(F.col("day").between(F.lit(lo_day), F.lit(hi_day)))
            in_range = in_half_open_range if include_lo else in_open_range
            df = in_range(in_days, lo, hi, self.time_col)
        return df.select(*self.schema.fieldNames())

    def read_with_folders(self, spark: SparkSession) -> DataFrame:
        """All stored records with the day, run and batch they were written under."""
        return spark.read.schema(T.StructType(self.schema.fields + _PARTITION_FIELDS)).parquet(self.path)


class NamedDocuments:
    """A Parquet folder of documents that are stored once for each ``_id``.

    ``filed_by`` is the time by which a document is filed: its hour is the block
    of the folder in which the document lies.  It must always be the same for the
    same document, and a batch should span little of it: its names are compared
    only with those filed in the same time, so that a write costs the same however
    much is stored.  A document that is there already stays as it is.  One writer
    at a time may add to a block.
    """

    def __init__(self, path: str, schema: T.StructType, filed_by: str, time_col: str = "time"):
        self.path = path.rstrip("/")
        self.schema = schema
        self.filed_by = filed_by
        self.block = F.floor(F.unix_seconds(filed_by) / 3600).cast("bigint").alias("block")
        self.time_col = time_col

    def write_batch(self, batch: DataFrame, batch_id: int, run: str = "batch") -> None:
        """Add the batch's documents that aren't stored yet."""
        spark = batch.sparkSession
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # The time is stored with each document, so that the names of other times are skipped by row group.
        fields = dict.fromkeys([*self.schema.fieldNames(), self.filed_by])
        named = batch.select(*fields, self.block).dropDuplicates(["_id"])
        try:
            stored = spark.read.schema(f"_id string, {self.filed_by} timestamp, block long").parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            named = named.join(stored.where(self.filed_with(batch)), "_id", "left_anti")
        named.write.mode("append").partitionBy("block").parquet(self.path)

    def filed_with(self, batch: DataFrame) -> Column:
        """Which stored documents are filed in the blocks and the time that ``batch`` spans, or without a time."""
        micros = F.unix_micros(self.filed_by)
        spans = batch.groupBy(self.block).agg(F.min(micros).alias("first"), F.max(micros).alias("last")).collect()
        timed = [span for span in spans if span.block is not None]
        inside = F.col("block").isin([span.block for span in timed])
        if len(timed) < len(spans):
            inside = inside | F.col("block").isNull()
        if not timed:
            return inside
        first, last = (F.timestamp_micros(F.lit(end)) for end in (min(span.first for span in timed), max(span.last for span in timed)))
        return inside & (F.col(self.filed_by).isNull() | F.col(self.filed_by).between(first, last))

    def writer(self, run: str):
        """A ``foreachBatch`` callback."""
        return self.write_batch

    def read(
        self,
        spark: SparkSession,
        lo: str | dt.datetime | None = None,
        hi: str | dt.datetime | None = None,
        include_lo: bool = False,
    ) -> DataFrame:
        """The stored documents; with bounds, those with ``lo < time < hi``, or ``lo <= time < hi`` with ``include_lo``."""
        df = spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())
        if lo is not None and hi is not None:
            df = (in_half_open_range if include_lo else in_open_range)(df, lo, hi, self.time_col)
        return df


def position_documents(path: str) -> NamedDocuments:
    """Archived messages, each named after its record: topic, partition and offset.  A block is an hour of arrival."""
    return NamedDocuments(path, schemas.ARCHIVED_POSITION, filed_by="msg_ts")


def link_stat_documents(path: str) -> NamedDocuments:
    """Link statistics, each named after its slot and link.  A block is an hour of slots."""
    return NamedDocuments(path, schemas.LINK_STAT_DOCUMENT, filed_by="time")


def position_archive(store: Store) -> PartitionedStore | DocumentStore | NamedDocuments:
    """The archive in a folder; a store is returned as it is."""
    return PartitionedStore(store, schemas.POSITION) if isinstance(store, str) else store


def link_stats_store(store: Store) -> PartitionedStore | DocumentStore | NamedDocuments:
    """The statistics store in a folder; a store is returned as it is."""
    return PartitionedStore(store, schemas.LINK_STAT) if isinstance(store, str) else store


class DocumentStore:
    """A store behind any Spark connector (a document database, JSON files, ...).

    Writes append and are therefore at-least-once: a replayed batch is stored
    again.  Reads apply the declared schema, so the store's own id is never
    returned, and push the time range to the connector as a filter.
    """

    def __init__(
        self,
        schema: T.StructType,
        fmt: str,
        options: dict | None = None,
        location: str | None = None,
        time_col: str = "time",
    ):
        self.schema = schema
        self.fmt = fmt
        self.options = dict(options or {})
        self.location = location
        self.time_col = time_col

    def write_batch(self, batch: DataFrame, batch_id: int, run: str = "batch") -> None:
        append_documents(batch.select(*self.schema.fieldNames()), self.fmt, self.options, self.location)

    def writer(self, run: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, batch_id, run)

        return write

    def read(
        self,
        spark: SparkSession,
        lo: str | dt.datetime | None = None,
        hi: str | dt.datetime | None = None,
        include_lo: bool = False,
    ) -> DataFrame:
        """The stored documents; with bounds, those with ``lo < time < hi``, or ``lo <= time < hi`` with ``include_lo``."""
        reader = spark.read.format(self.fmt).options(**self.options).schema(self.schema)
        df = reader.load(self.location) if self.location else reader.load()
        if lo is not None and hi is not None:
            in_range = in_half_open_range if include_lo else in_open_range
            df = in_range(df, lo, hi, self.time_col)
        return df.select(*self.schema.fieldNames())


#: A folder, or a store in any of its forms.
Store = str | PartitionedStore | DocumentStore | NamedDocuments


def mongodb_store(schema: T.StructType, database: str, collection: str, **options: str) -> DocumentStore:
    """A collection of the MongoDB Spark connector (which must be on the classpath).

    The connector replaces documents by ``_id``: with that field in ``schema``,
    a batch that comes twice is stored once.
    """
    return DocumentStore(
        schema, "mongodb", {"database": database, "collection": collection, **options}
    )


def read_archive_documents(
    spark: SparkSession, location: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Scan an archive of position documents with the declared ten-field schema.

    The store's own document id is never read.  Works for a Parquet file or
    folder and for any connector that accepts a schema.
    """
    reader = spark.read.format(fmt).options(**(options or {})).schema(schemas.POSITION)
    return reader.load(location).select(*schemas.POSITION_FIELDS)


def append_documents(
    batch: DataFrame, fmt: str, options: dict, location: str | None = None
) -> None:
    """Append a batch to a connector-backed store (at-least-once)."""
    writer = batch.write.format(fmt).mode("append").options(**options)
    writer.save(location) if location else writer.save()
