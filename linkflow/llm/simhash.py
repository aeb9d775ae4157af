"""SimHash near-duplicates: fingerprints, a Gray-ordered index of shared bits, and their groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.components import connected_components
from linkflow.session import checkpoint_root

SEED = 42
#: Children of one node of the index.
FAN_OUT = 8
#: Pairs of fingerprint and node that a search step holds at once.
FRONTIER = 1 << 17
#: Fingerprints that share a quarter before they are divided further.
LARGE_GROUP = 10_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of the word shingles, repeats included; 0 if there is no word.

    A-Z count as lower case, words end at ASCII white space, and fewer words
    than ``shingle`` make one shingle.  A bit is set if over half the shingles'
    XXH64 values have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
    set_in = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """doc_id and the fingerprint (a long with the 64 bits) of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            bits = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, bits long")


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit word in Gray order, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _part(bits: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))


def _levels(keys: np.ndarray, bits: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The index over fingerprints in order of (key, Gray rank), leaves first.

    A node stands for a run of neighbours with one key.  It knows which bits all
    of them share (``mask``) and how these are set (``bits``); what a parent
    knows already is taken out of its children.
    """
    level = {"key": keys, "all": bits, "any": bits, "first": np.arange(len(bits)), "last": np.arange(1, len(bits) + 1)}
    levels = []
    while True:
        new = np.concatenate(([True], level["key"][1:] != level["key"][:-1]))
        start = np.flatnonzero(new)
        in_key = np.arange(len(new)) - np.repeat(start, np.diff(np.append(start, len(new))))
        level["mask"] = ~(level["all"] ^ level["any"])
        levels.append(level)
        if len(start) == len(new):
            break
        heads = np.flatnonzero(in_key % FAN_OUT == 0)
        level["parent"] = np.cumsum(in_key % FAN_OUT == 0) - 1
        level = {
            "key": level["key"][heads],
            "all": np.bitwise_and.reduceat(level["all"], heads),
            "any": np.bitwise_or.reduceat(level["any"], heads),
            "first": level["first"][heads],
            "last": np.append(level["first"][heads[1:]], len(bits)),
            "child": heads,
            "children": np.diff(np.append(heads, len(new))),
        }
    for child, parent in zip(levels, levels[1:], strict=False):
        child["own"] = child["mask"] & ~parent["mask"][child["parent"]]
    levels[-1]["own"] = levels[-1]["mask"]
    return levels


def close_pairs(keys: np.ndarray, bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair (i < j) with one key and at most ``most`` differing bits, in portions.

    The rows must be in order of key.  All fingerprints descend the index
    together; differences add up on the way, and a node beyond ``most`` is left
    with all that is under it.
    """
    if len(bits) < 2:
        return
    levels = _levels(keys, bits)
    top = len(levels) - 1
    sizes = levels[top]["last"] - levels[top]["first"]
    root = np.repeat(np.arange(len(sizes)), sizes)
    alone = sizes[root] == 1
    asks = np.flatnonzero(~alone)
    stack = [(top, asks[i : i + FRONTIER], root[asks[i : i + FRONTIER]], None) for i in range(0, len(asks), FRONTIER)]
    while stack:
        depth, query, node, so_far = stack.pop()
        level = levels[depth]
        apart = np.bitwise_count((bits[query] ^ level["all"][node]) & level["own"][node])
        if so_far is not None:
            apart = apart + so_far
        keep = (apart <= most) & (level["last"][node] > query + 1)  # a pair is found from its first member
        query, node, apart = query[keep], node[keep], apart[keep]
        if depth == 0:
            if len(query):
                yield query, node
            continue
        count = level["children"][node]
        ends = np.cumsum(count)
        for first, last in _portions(ends):
            n = count[first:last]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            children = np.repeat(level["child"][node[first:last]], n) + step
            stack.append((depth - 1, np.repeat(query[first:last], n), children, np.repeat(apart[first:last], n)))


def _portions(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of entries whose counts sum to about ``FRONTIER`` at most."""
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + FRONTIER, "right")))
        yield first, last
        first = last


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (the smallest member of each one's group) after uniting the groups of ``a`` and ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (nearer := labels[labels]).tobytes() != labels.tobytes():
            labels = nearer


def _group_links(most: int):
    """Rows of whole keys in, links from each fingerprint's document to one of its group out."""

    def links(keys: np.ndarray, bits: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        labels = np.arange(len(bits))
        for a, b in close_pairs(keys, bits.view(np.uint64), most):
            labels = _united(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(bits)))
        return pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(docs[labels[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate((old, new.to_numpy(zero_copy_only=False))) for old, new in zip(kept, batch.columns, strict=True)]
            if not len(rows[0]):
                continue
            begun = int(np.searchsorted(rows[0] == rows[0][-1], True))  # the last key may go on
            if begun:
                yield links(*(x[:begun] for x in rows))
            kept = [x[begun:] for x in rows]
        yield links(*kept)

    return run


def _keyed(prints: DataFrame, most: int, large_group: int) -> DataFrame:
    """Each fingerprint under keys of which two close ones share at least one.

    Cut into ``most`` + 1 parts, two fingerprints that differ in ``most`` bits
    are equal in one part.  Where very many share a part, the other bits are cut
    in the same way, which gives finer keys for them.
    """
    parts, width = most + 1, 64 // (most + 1)
    places = [(i * width, width if i < most else 64 - i * width) for i in range(parts)]
    bits = F.col("bits")
    tagged = prints.select(
        "*", F.explode(F.array(*(F.struct(F.lit(i).alias("part"), _part(bits, *at).alias("value")) for i, at in enumerate(places)))).alias("k")
    ).select(*prints.columns, "k.part", "k.value")
    crowded = tagged.groupBy("part", "value").count().where(F.col("count") > large_group).select("part", "value", F.lit(True).alias("crowded"))
    if parts << width <= 1 << 20:  # there can't be more of them than this
        crowded = F.broadcast(crowded)
    tagged = tagged.join(crowded, ["part", "value"], "left")
    finer = F.lit(None).cast("array<bigint>")
    for i, (first, size) in enumerate(places):
        # The bits without this part, closed up, and cut again.
        low = _part(bits, 0, first) if first else F.lit(0).cast("long")
        high = F.shiftrightunsigned(bits, first + size) if first + size < 64 else F.lit(0).cast("long")
        rest, left = low.bitwiseOR(F.shiftleft(high, first)), 64 - size
        step = left // parts
        cuts = [(j * step, step if j < most else left - j * step) for j in range(parts)]
        finer = F.when(F.col("part") == i, F.array(*(F.xxhash64(F.lit(j), _part(rest, *at)) for j, at in enumerate(cuts)))).otherwise(finer)
    under = F.when(F.col("crowded"), finer).otherwise(F.array(F.lit(0).cast("long")))
    return tagged.select(F.explode(under).alias("under"), "part", "value", *prints.columns).select(
        F.xxhash64("part", "value", "under").alias("key"), *prints.columns
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, most: int = 3, text: str = "text", large_group: int = LARGE_GROUP
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    Two documents are linked if their fingerprints differ in ``most`` bits or
    fewer; component_id is the smallest doc_id that links lead to, the own one
    included.  Null, empty and blank texts have fingerprint zero and are linked
    like any other.  Rows with a null doc_id are left out; a repeated doc_id
    keeps its rows.  No rows give no rows; other columns are ignored.

    Equal fingerprints are one entry of the index, so copies cost nothing
    there.  Each entry goes to the tasks of the bit patterns it could share with
    a close one.  A task sorts its entries by Gray rank and builds the index of
    shared bits, and passes on only links to one member of each local group.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle, text).checkpoint()
    entries = prints.groupBy("bits").agg(F.min("doc_id").alias("doc"))
    keyed = _keyed(entries, most, large_group).select("key", "bits", "doc")
    links = (
        keyed.repartition("key")
        .sortWithinPartitions("key", gray_rank(F.col("bits")))
        .mapInArrow(_group_links(most), "a long, b long")
    )
    groups = connected_components(links)
    named = entries.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bits", F.coalesce("component", "doc").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
