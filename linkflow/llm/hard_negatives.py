"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Candidates lie in Parquet blocks along a Hilbert curve, so that a block's
vectors are neighbours.  Each block knows the range of its components; interval
arithmetic on these ranges tells which blocks can hold a score that an anchor
asks for, and only those are multiplied with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkflow.llm.vector_search import inner_products, usable
from linkflow.session import checkpoint_root, work_folder

#: Rows in one block of candidates, and rows of anchors with their windows in one tile.
BLOCK_ROWS, TILE_ROWS = 512, 512
#: Tiles for which a task keeps results open while it reads blocks; any number gives the same result.
OPEN_TILES = 256
#: Blocks that a cell holds at least, if there are so many.
CELL_BLOCKS = 64
#: Blocks whose ranges are weighed against each other; any number gives the same result.
PAGE_BLOCKS = 2048
#: Bits of each component that place a vector on the curve.
CURVE_BITS = 2
LEAST, MOST = -(2**63), 2**63 - 1

_ARRAYS = {"ids": np.int64, "labels": np.int64, "vectors": np.float64, "owners": np.int32, "windows": np.int64, "floors": np.int64, "ceilings": np.int64}
_ZONE = "block long, dims long, rows long, low_label long, high_label long, low binary, high binary"


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Where each point (a row of whole numbers below 2**bits) lies on the Hilbert curve; the keys sort as bytes."""
    axes = points.T.astype(np.uint32)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):  # undo the turns of each level, the coarsest first
        for axis in axes:
            upper = axis & bit > 0
            change = np.where(upper, bit - 1, (axes[0] ^ axis) & (bit - 1)).astype(np.uint32)
            axes[0] ^= change
            axis ^= np.where(upper, 0, change).astype(np.uint32)
    axes = np.bitwise_xor.accumulate(axes, axis=0)  # from Gray code to rank
    turn = np.zeros(axes.shape[1], np.uint32)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(axes[-1] & bit > 0, bit - 1, 0).astype(np.uint32)
    axes ^= turn
    levels = [(axes >> np.uint32(b) & 1).T for b in range(bits - 1, -1, -1)]
    return [key.tobytes() for key in np.packbits(np.concatenate(levels, axis=1).astype(np.uint8), axis=1)]


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, vectors) for each length of vector in a batch; the lengths in ascending order."""
    column = batch.column("vector")
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        yield rows, flat[starts[rows][:, None] + np.arange(dims)]


def _along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, label, vector) with ``dims`` and the ``curve`` key by which neighbours stand together."""
    low, high = rows.select(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, width = low or 0.0, max((high or 0.0) - (low or 0.0), 1.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.empty(batch.num_rows, object)
            for at, vectors in _matrices(batch):
                steps = np.minimum((vectors - low) / width * 2**CURVE_BITS, 2**CURVE_BITS - 1)
                keys[at] = hilbert_keys(steps, CURVE_BITS) if vectors.shape[1] else b""
            yield batch.append_column("curve", pa.array(keys, pa.binary()))

    return rows.withColumn("dims", F.size("vector")).mapInArrow(place, "vec_id long, label long, vector array<double>, dims int, curve binary")


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Candidates in blocks, a row each: a matrix, its ids and labels, and the range of every component."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, labels = (batch.column(name).to_numpy().astype(np.int64) for name in ("vec_id", "label"))
            for rows, vectors in _matrices(batch):
                for first in range(0, len(rows), BLOCK_ROWS):
                    part, matrix = rows[first : first + BLOCK_ROWS], vectors[first : first + BLOCK_ROWS]
                    zone = {"block": number, "dims": matrix.shape[1], "rows": len(part), "low_label": labels[part].min(), "high_label": labels[part].max()}
                    ranges = {"low": matrix.min(axis=0).tobytes(), "high": matrix.max(axis=0).tobytes()}
                    payload = {"ids": ids[part].tobytes(), "labels": labels[part].tobytes(), "vectors": matrix.tobytes()}
                    yield pa.RecordBatch.from_pylist([zone | ranges | payload])
                    number += 1

    return (
        placed.repartitionByRange("dims", "label", "curve", "vec_id")  # ids divide copies of one vector
        .sortWithinPartitions("dims", "label", "curve", "vec_id")
        .mapInArrow(pack, f"{_ZONE}, ids binary, labels binary, vectors binary")
    )


def _in_tiles(asked: DataFrame) -> DataFrame:
    """Anchors and their windows in tiles, a row each; an anchor's vector is held once for all its windows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = {name: batch.column(name).to_numpy().astype(np.int64) for name in ("vec_id", "label", "window_id", "floor", "ceiling")}
            for rows, vectors in _matrices(batch):
                for first in range(0, len(rows), TILE_ROWS):
                    part = rows[first : first + TILE_ROWS]
                    ids, at, owners = np.unique(column["vec_id"][part], return_index=True, return_inverse=True)
                    arrays = {"ids": ids, "labels": column["label"][part][at], "vectors": vectors[first + at], "owners": owners}
                    arrays |= {"windows": column["window_id"][part], "floors": column["floor"][part], "ceilings": column["ceiling"][part]}
                    payload = {name: array.astype(_ARRAYS[name]).tobytes() for name, array in arrays.items()}
                    yield pa.RecordBatch.from_pylist([{"tile": number, "dims": vectors.shape[1]} | payload])
                    number += 1

    return (
        asked.repartitionByRange("dims", "label", "curve", "vec_id")
        .sortWithinPartitions("dims", "label", "curve", "vec_id")
        .mapInArrow(pack, "tile long, dims long, " + ", ".join(f"{name} binary" for name in _ARRAYS))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches one by one, their packed arrays restored."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            for name, value in row.items():
                kind = _ARRAYS.get(name.removeprefix("their_"))
                if kind:
                    row[name] = np.frombuffer(value, kind)
            for owner in {"", "their_"} & {name.removesuffix("vectors") for name in row}:
                row[f"{owner}vectors"] = row[f"{owner}vectors"].reshape(len(row[f"{owner}ids"]), row["dims"])
            yield row


def wanted_blocks(tile: dict, zones: dict, k: int, same_label: bool) -> np.ndarray:
    """For each window of a tile and each block, whether the block may hold one of the window's ``k`` best.

    A block's ranges bound the scores of its rows from both sides.  It is left
    out if no score can lie in the window, or if blocks that are sure to have
    enough rows in the window are sure to score higher.
    """
    above, below = np.maximum(tile["vectors"], 0), np.minimum(tile["vectors"], 0)
    most, least = above @ zones["high"].T + below @ zones["low"].T, above @ zones["low"].T + below @ zones["high"].T
    slack = 1e-9 * (np.abs(tile["vectors"]) @ np.maximum(np.abs(zones["low"]), np.abs(zones["high"])).T)  # for rounding
    most, least = (most + slack)[tile["owners"]], (least - slack)[tile["owners"]]
    label = tile["labels"][tile["owners"]][:, None]
    within, alone = (zones["low_label"] <= label) & (label <= zones["high_label"]), zones["low_label"] == zones["high_label"]
    possible, certain = (within, within & alone) if same_label else (~(within & alone), ~within)
    floor, ceiling = tile["floors"][:, None].astype(np.float64), tile["ceilings"][:, None].astype(np.float64)
    sure = np.where(certain & (least >= floor) & (most <= ceiling), least, -np.inf)
    order = np.argsort(-sure, axis=1)
    sure = np.take_along_axis(sure, order, axis=1)
    enough = np.cumsum(zones["rows"][order], axis=1) > k  # one more, as the anchor itself doesn't count
    reached = np.where(enough.any(axis=1), np.take_along_axis(sure, enough.argmax(axis=1)[:, None], axis=1)[:, 0], -np.inf)
    return possible & (most >= np.maximum(floor, reached[:, None])) & (least <= ceiling)


def _choices(tiles: DataFrame, blocks: DataFrame, pages: int, k: int, same_label: bool) -> DataFrame:
    """The blocks that each tile has to read: tile, block.  Reads the blocks' ranges only."""
    zones = blocks.select("block", "dims", "rows", "low_label", "high_label", "low", "high")

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, page = list(batches), TaskContext.get().partitionId()
        table = pa.Table.from_batches(batches) if batches else pa.table({"dims": pa.array([], pa.int32())})
        for dims in set(table.column("dims").to_pylist()):
            part = table.filter(pc.equal(table.column("dims"), dims))
            whole = {name: part.column(name).to_numpy().astype(np.int64).tobytes() for name in ("block", "rows", "low_label", "high_label")}
            yield pa.RecordBatch.from_pylist([{"page": page, "dims": dims} | whole | {name: b"".join(part.column(name).to_pylist()) for name in ("low", "high")}])

    stacked = zones.repartition(max(1, pages)).mapInArrow(
        stack, "page long, dims long, block binary, rows binary, low_label binary, high_label binary, low binary, high binary"
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            zones = {name: np.frombuffer(row[name], np.int64) for name in ("block", "rows", "low_label", "high_label")}
            zones |= {name: np.frombuffer(row[name]).reshape(len(zones["block"]), row["dims"]) for name in ("low", "high")}
            chosen = zones["block"][wanted_blocks(row, zones, k, same_label).any(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(chosen), row["tile"])), pa.array(chosen)], ["tile", "block"])

    everywhere = tiles.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(max(0, pages - 1)))))
    return everywhere.join(stacked, ["page", "dims"]).mapInArrow(choose, "tile long, block long")


def best_in_windows(asked: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates in each window of scores: anchor_id, window_id, rank, vec_id, score.

    ``asked`` has a row for each window: the anchor's vec_id, label, vector,
    dims and curve key, ``window_id``, and the lowest and highest score allowed
    (``floor``, ``ceiling``).  Candidates have the anchor's label or, without
    ``same_label``, any other.

    The blocks are dealt over cells, as many as there are shuffle partitions if
    there are blocks enough.  A tile goes once to each cell that holds a block
    it has to read, and gets one list of results from it.
    """
    number = blocks.count()
    cells = min(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-number // CELL_BLOCKS)) or 1
    tiles = _in_tiles(asked).checkpoint()
    cell = F.pmod(F.xxhash64("block"), F.lit(cells)).alias("cell")
    routes = _choices(tiles, blocks, -(-number // PAGE_BLOCKS), k, same_label).groupBy("tile", cell).agg(F.collect_list("block").alias("to_read"))
    stored = blocks.select(cell, "block", *(F.col(name).alias(f"their_{name}") for name in ("ids", "labels", "vectors")))
    pairs = tiles.join(routes, "tile").join(stored, "cell").where(F.array_contains("to_read", F.col("block"))).drop("to_read", "cell", "block")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_tiles = {}  # each with its best so far, over all blocks that this task has had

        def closed(tile: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, open_tiles.pop(tile)[:4])], ["anchor_id", "window_id", "vec_id", "score"])

        for row in _rows(batches):
            *earlier, places, floors = open_tiles.get(row["tile"], (*[np.zeros(0, np.int64)] * 5, row["floors"]))
            owners, theirs = row["owners"], row["their_ids"]
            scores = inner_products(row["vectors"], row["their_vectors"])[owners]
            fits = (row["labels"][:, None] == row["their_labels"]) == same_label
            fits = (fits & (row["ids"][:, None] != theirs))[owners] & (scores >= floors[:, None]) & (scores <= row["ceilings"][:, None])
            if len(theirs) > k:
                kth = np.partition(np.where(fits, scores, LEAST), len(theirs) - k, axis=1)[:, len(theirs) - k]
                fits &= scores >= kth[:, None]
            window, at = np.nonzero(fits)
            found = row["ids"][owners[window]], row["windows"][window], theirs[at], scores[window, at]
            found, window = [np.concatenate(pair) for pair in zip(earlier, found)], np.concatenate((places, window))
            order = np.lexsort((found[2], ~found[3], window))
            rank = np.arange(len(order)) - np.searchsorted(window[order], window[order])
            order, full = order[rank < k], order[rank == k - 1]
            floors = floors.copy()
            floors[window[full]] = found[3][full]  # from now on only what beats or equals the last of k
            open_tiles[row["tile"]] = (*(column[order] for column in found), window[order], floors)
            if len(open_tiles) > OPEN_TILES:
                yield closed(next(iter(open_tiles)))
        for tile in list(open_tiles):
            yield closed(tile)

    best_first = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    hits = pairs.mapInArrow(score, "anchor_id long, window_id long, vec_id long, score long")
    return hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and vector (whole numbers held as doubles);
    ``anchors`` says which rows are anchors.  An anchor's positives are the
    ``positives`` other rows of its label with the highest inner product.  For
    each of them, the ``negatives`` best rows of other labels are returned among
    those whose score lies between the two shares, in ``percent``, of the
    positive's score.  Ties go to the smaller vec_id; fewer rows that fit give
    fewer results, and a positive with a score below zero gives none.

    Rows with a null id or label or a vector that isn't ``usable`` take no part,
    and vectors are compared with those of their length only.  A vec_id that
    repeats counts once for each row as a candidate; as an anchor, one of its
    rows counts.
    """
    checkpoint_root(vectors.sparkSession)
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))
    rows = vectors.where(named).select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    placed = _along_curve(rows)
    folder = work_folder(vectors.sparkSession, "blocks")
    _in_blocks(placed).write.parquet(folder)
    blocks = vectors.sparkSession.read.parquet(folder)
    asked = placed.where(anchors).dropDuplicates(["vec_id"]).checkpoint()
    anything = [F.col("vec_id").alias("window_id"), F.lit(LEAST).alias("floor"), F.lit(MOST).alias("ceiling")]
    near = (
        best_in_windows(asked.select("*", *anything), blocks, positives, same_label=True)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        .distinct()
        .checkpoint()
    )
    share = lambda part: F.col("positive_score").cast("decimal(20,0)") * part / 100
    windows = near.where("positive_score >= 0").select(
        F.col("anchor_id").alias("vec_id"),
        F.col("positive_id").alias("window_id"),
        F.ceil(share(percent[0])).cast("long").alias("floor"),
        F.floor(share(percent[1])).cast("long").alias("ceiling"),
    )
    far = best_in_windows(asked.join(windows, "vec_id"), blocks, negatives, same_label=False)
    return far.select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near, ["anchor_id", "positive_id"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
