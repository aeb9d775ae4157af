"""Contiguous shards of near-equal byte size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root


def balanced_shards(
    rows: DataFrame, shards: int, size: str = "size", order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """``rows`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Rows are put in the order of ``order`` over the whole table and cut where
    the running total of ``size`` passes equal shares of the grand total, so
    every shard is a contiguous run of that order and differs from its share by
    less than the largest row.  With fewer or very uneven rows, shards may be
    empty.  Null and negative sizes count as zero; null order keys come first;
    rows equal in every order key keep some fixed order.  An empty table gives
    an empty result.

    Only each partition's totals are combined globally: the rows are ranged
    over partitions once, running sums are taken inside the partitions, and a
    partition's start is the sum of the totals before it.  A key that many rows
    share is spread over partitions when ``order`` goes on with a finer column.
    Pass narrow rows and join the payload back where it is needed.
    """
    checkpoint_root(rows.sparkSession)
    weight = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    # The ranges come from a sample, which a second run might draw anew: write them down.
    ranged = (
        rows.withColumn("_weight", weight)
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_tie", F.monotonically_increasing_id())
        .checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("_part")
        .agg(F.sum("_weight").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select(  # one row for each partition, however many rows there are
            "_part",
            F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
            F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
        )
    )
    running = Window.partitionBy("_part").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumn("_sum", F.sum("_weight").over(running))
        .withColumn("_index", F.row_number().over(running))
        .join(F.broadcast(parts), "_part")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_sum") - F.col("_weight") / 2)
        .withColumn("_row", F.col("_rows_before") + F.col("_index") - 1)
        .withColumn(
            "shard",
            F.least(
                F.lit(shards - 1),
                F.coalesce(F.floor(F.try_divide(F.col("_middle") * shards, F.col("_total"))), F.lit(0)),
            ).cast("int"),
        )
    )
    starts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))  # a row for each shard
    return placed.join(F.broadcast(starts), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_start")).alias("slot")
    )
