"""Replaying stored rows into a stream in order (backfill).

Stored history (topic records in arrival order, archived positions in event
time order) is cut at multiples of a fixed time interval and appended to a
stream's input folder one interval after another, rows without a time last.
Where a row falls depends on its own time only, so the order and partitioning of
the table change nothing.

For a running query the table is read and written once, whatever the number of
intervals, and each interval then appears in the input folder at once, as a
folder that gets its final name.  A query that looks while files are being
written would take a part of the interval as a trigger of its own, whose
watermark could make the other part late.

A callback after each interval lets a running query take it as its own trigger
(``processAllAvailable``), which makes micro-batch boundaries, and with them
watermark behaviour, reproducible.  The interval thus defines which records are
late, and how many triggers a history takes: a trigger has a fixed cost, so a
longer history wants a longer interval.  There is no wall-clock pacing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.session import work_folder

CHUNK = "_chunk"
#: Chunk of the rows without a time: after all others.
LAST_CHUNK = 2**62
#: Rows of an interval for each partition of a stream's state, and the partitions of a short interval.
STATE_ROWS, STATE_PARTITIONS = 250_000, 8
#: Most rows of an interval in one file.  A file is read by one task, so these are what a trigger's tasks share.
FILE_ROWS = 25_000


def chunk_of(time: Column, interval: int) -> Column:
    """Which interval of so many seconds a time lies in."""
    number = F.floor(F.unix_micros(time) / F.lit(interval * 1_000_000))
    return F.coalesce(number, F.lit(LAST_CHUNK)).cast("bigint")


@dataclass(frozen=True)
class History:
    """A stored table in the intervals of time in which it is replayed."""

    rows: DataFrame
    order_col: str
    interval: int
    #: The intervals that have rows, in order.
    chunks: list[int]
    #: Rows of the interval that has most.
    most_rows: int

    def part(self, chunk: int) -> DataFrame:
        return self.between(chunk, chunk)

    def between(self, first: int, last: int) -> DataFrame:
        """The rows of the intervals from ``first`` to ``last``."""
        time = F.col(self.order_col)
        if first == LAST_CHUNK:
            return self.rows.where(time.isNull())
        begin = time >= F.timestamp_seconds(F.lit(first * self.interval))
        if last == LAST_CHUNK:
            return self.rows.where(begin | time.isNull())
        return self.rows.where(begin & (time < F.timestamp_seconds(F.lit((last + 1) * self.interval))))


def history(rows: DataFrame, order_col: str, interval: int) -> History:
    """``rows`` ready to be replayed; only the intervals' numbers and row counts pass through the driver."""
    counted = rows.groupBy(chunk_of(F.col(order_col), interval).alias(CHUNK)).agg(F.count("*").alias("n")).collect()
    return History(rows, order_col, interval, sorted(row[CHUNK] for row in counted), max((row["n"] for row in counted), default=0))


@contextmanager
def state_for_intervals(past: History) -> Iterator[None]:
    """Streams that are started inside keep their state in as many partitions as one interval's rows call for.

    Every trigger commits every partition, even an empty one, so with the
    partitions of a large batch job a replay would spend its time on commits.
    The session's own setting is the most there can be, and it stays as it is.
    """
    conf, name = past.rows.sparkSession.conf, "spark.sql.shuffle.partitions"
    setting = conf.get(name)
    conf.set(name, str(min(int(setting), max(STATE_PARTITIONS, -(-past.most_rows // STATE_ROWS)))))
    try:
        yield
    finally:
        conf.set(name, setting)


def written_by_interval(spark: SparkSession, rows: DataFrame, order_col: str, interval: int) -> DataFrame:
    """Computed rows written down by interval, so that an interval reads its own part only.

    Sorting all rows by time would compute them twice, once to learn how the times are spread.
    """
    folder = work_folder(spark, "intervals")
    # Spark's default type for stored times has no statistics to skip row groups by.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    numbered = rows.withColumn(CHUNK, chunk_of(F.col(order_col), interval))
    # Brings an interval's rows together in few files, and still divides a long interval among tasks.
    numbered.hint("rebalance", F.col(CHUNK)).write.partitionBy(CHUNK).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def replay(
    past: History,
    write: Callable[[DataFrame], None],
    after: Callable[[], None] | None = None,
    first: int = 0,
    last: int | None = None,
) -> None:
    """Hand the intervals ``first..last`` (positions in ``past.chunks``) to ``write`` in order."""
    for chunk in past.chunks[first : None if last is None else last + 1]:
        write(past.part(chunk))
        if after:
            after()


def waiting_intervals(past: History, path: str, chunks: list[int]) -> Callable[[int], None]:
    """Write the rows of ``chunks`` out of a stream's sight; return what lets the stream see one of them.

    The stream must look for files in subfolders (``recursiveFileLookup``).
    """
    spark, number = past.rows.sparkSession, uuid.uuid4().hex[:12]
    waiting = f"{path}/_waiting-{number}"  # streams don't look into folders whose names begin like this
    inside = past.between(chunks[0], chunks[-1])
    numbered = inside.withColumn(CHUNK, chunk_of(F.col(past.order_col), past.interval))
    numbered.write.option("maxRecordsPerFile", FILE_ROWS).partitionBy(CHUNK).parquet(waiting)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def show(chunk: int) -> None:
        if not files.rename(hadoop.Path(f"{waiting}/{CHUNK}={chunk}"), hadoop.Path(f"{path}/{number}-{chunk}")):
            raise OSError(f"interval {chunk} can't be moved to {path}")

    return show
