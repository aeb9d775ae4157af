"""Exact top-k search by inner product: tiled matrix products, then a tree of merges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root

#: Components in one tile of vectors; as doubles they take 2 MB.
TILE_COMPONENTS = 1 << 18
#: Lists that one merge joins into one.
FAN_IN = 32
#: Whole numbers up to this one are exact as doubles.
EXACT = 2**53

_TILE = "tile long, dims int, ids binary, vectors binary"
_HITS = "query_id long, vec_id long, score long, cell int"


def usable(vector: Column) -> Column:
    """Whether a vector can be scored: it is there and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _packed(vectors: DataFrame) -> DataFrame:
    """Vectors of equal length (columns vec_id, vector) as tiles: one row holds a whole matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        schema = pa.schema([("tile", pa.int64()), ("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            column = batch.column("vector")
            lengths = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate(([0], np.cumsum(lengths)))
            for dims in np.unique(lengths):
                rows = np.flatnonzero(lengths == dims)
                step = max(1, TILE_COMPONENTS // max(1, int(dims)))
                for first in range(0, len(rows), step):
                    chosen = rows[first : first + step]
                    matrix = flat[starts[chosen][:, None] + np.arange(dims)]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "tile": [number],
                            "dims": [int(dims)],
                            "ids": [ids[chosen].astype(np.int64).tobytes()],
                            "vectors": [matrix.astype(np.float64).tobytes()],
                        },
                        schema=schema,
                    )
                    number += 1

    return vectors.mapInArrow(pack, _TILE)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond 64 bits they stay at the ends of the range."""
    if np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0) < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, -(2**63), 2**63 - 1).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= bound)
    else:
        near = np.arange(len(scores))
    order = np.lexsort((ids[near], np.invert(scores[near])))  # ~x falls as x grows, without overflow
    return near[order[:k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector`` (array of whole numbers held as
    doubles); other columns are ignored.  A vector isn't compared with a query
    of the same id, nor with queries of another length.  Ranks start at 1, ties
    go to the smaller vec_id, and a query with fewer than ``k`` partners gets
    them all.  Vectors that aren't ``usable`` take no part.  A vec_id that
    repeats counts once for each row.

    Vectors are packed into tiles of bounded size, so that what is joined are a
    few matrices and not single vectors.  Tiles meet in a grid of cells: vector
    tiles are dealt over its rows and query tiles over its columns, and a tile
    goes once to each cell of its row or column.  There it meets all tiles of
    the other side, so what is sent grows with the tiles and not with their
    pairs.  Each product keeps ``k`` hits for each query, and these short lists
    are merged in a tree of fan-in ``FAN_IN``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pick = lambda rows: rows.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    # Queries come from all over the table: fewer partitions give fuller tiles.
    asked = _packed(pick(queries).repartition(max(1, cells // FAN_IN)))
    # As many columns as make both sides send about as much.
    columns = min(cells, max(1, round(math.sqrt(cells * queries.count() / max(1, vectors.count())))))
    rows = cells // columns
    dealt = lambda over: F.pmod(F.xxhash64("tile"), F.lit(over))
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    stored = (
        _packed(pick(vectors))
        .select(dealt(rows).alias("row"), every(columns).alias("column"), "dims", "ids", "vectors")
        .withColumn("cell", (F.col("row") * columns + F.col("column")).cast("int"))
        .drop("row", "column")
    )
    spread = (
        asked.select(every(rows).alias("row"), dealt(columns).alias("column"), "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
        .withColumn("cell", (F.col("row") * columns + F.col("column")).cast("int"))
        .drop("row", "column")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            matrix = np.frombuffer(row["vectors"]).reshape(len(ids), row["dims"])
            wanted = np.frombuffer(row["queries"]).reshape(len(query_ids), row["dims"])
            step = max(1, TILE_COMPONENTS // len(ids))
            found = []
            for first in range(0, len(query_ids), step):
                scores = inner_products(wanted[first : first + step], matrix)
                for query, line in zip(query_ids[first : first + step], scores, strict=True):
                    other = np.flatnonzero(ids != query)
                    best = other[_best(ids[other], line[other], k)]
                    found.append((np.full(len(best), query), ids[best], line[best]))
            hits = [np.concatenate(x) for x in zip(*found, strict=True)]
            cell = np.full(len(hits[0]), row["cell"], np.int32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, hits), pa.array(cell)], ["query_id", "vec_id", "score", "cell"])

    def merged(hits: DataFrame, *branch: Column) -> DataFrame:
        best_first = Window.partitionBy("query_id", *branch).orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    # Spark takes tiles for small, as they are few rows; broadcast, they would all pass through the driver.
    hits = stored.join(spread.hint("merge"), ["cell", "dims"]).mapInArrow(score, _HITS)
    branches = cells
    while branches > FAN_IN:
        branches = -(-branches // FAN_IN)
        hits = merged(hits, F.col("cell") % branches)
    return merged(hits).select("query_id", "rank", "vec_id", "score")
