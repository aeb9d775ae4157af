"""Benchmark decontamination: MinHash containment search by size class, then exact shingles.

Test items are short and documents may be long, so whole documents are no match
for an item's signature.  Items are therefore put in classes by their number of
shingles, and for each class a document is read in overlapping windows of
matching size: an item that a document holds lies whole in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.llm.tables import text_slices
from linkflow.llm.words import find_words, mixed

#: Non-ASCII characters that are neither letters, marks nor digits.
_OTHER_SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
#: Scripts that put no blanks between words: each of their characters counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Words are runs of these bytes of lower-cased UTF-8 without other signs: digits, a-z and all of non-ASCII letters.
WORD_BYTES = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
_TO_WORDS = bytes(c if WORD_BYTES[c] else 0x20 for c in range(256))

#: Items with fewer distinct shingles are looked up by each shingle.
SMALLEST_CLASS = 8
#: UTF-8 bytes of benchmark text whose signatures are sent to the tasks at a time.
BLOCK_BYTES = 16 << 20

_PLACE = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words, and how many runs each text has; fewer words make one run."""
    found = find_words(offsets, data, WORD_BYTES)
    words, counts = found.hashes, found.counts
    first = np.cumsum(counts) - counts
    padded = np.append(words, np.zeros(size, np.uint64))
    sums = np.zeros(len(words), np.uint64)
    for i in range(size):
        sums += padded[i : i + len(words)] * _PLACE[i]
    runs = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        sums[first[row]] = (words[first[row] : first[row] + counts[row]] * _PLACE[: counts[row]]).sum()
    kept = np.arange(len(words)) - np.repeat(first, counts) < np.repeat(runs, counts)
    return mixed(sums[kept]), runs


@dataclass
class SizeClass:
    """The MinHash values of the items of one size, each with its item, in order of value."""

    most: int  #: shingles in the largest item; 0 if each shingle is looked up by itself
    values: np.ndarray
    items: np.ndarray
    near: np.ndarray = field(init=False)  #: whether any value starts with these 20 bits

    def __post_init__(self):
        order = np.argsort(self.values, kind="stable")
        self.values, self.items = self.values[order], self.items[order]
        self.near = np.zeros(1 << 20, bool)
        self.near[self.values >> np.uint64(44)] = True

    @property
    def bins(self) -> int:
        return 2 * self.most

    def candidates(self, hashes: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, item) pairs of which a window of the text and the item share a minimum."""
        at = np.flatnonzero(self.near[hashes >> np.uint64(44)])
        first = np.searchsorted(self.values, hashes[at], "left")
        number = np.searchsorted(self.values, hashes[at], "right") - first
        at, first, number = at[number > 0], first[number > 0], number[number > 0]
        ends = np.cumsum(runs)
        text = np.searchsorted(ends, at, "right")
        if self.most and len(at):
            # A shared value counts if it is its bin's minimum in one of the two windows it lies in.
            start = ends[text] - runs[text]
            window = (at - start) // self.most
            least = np.zeros(len(at), bool)
            for w in (window, window - 1):
                low = np.maximum(start + w * self.most, start)
                high = np.minimum(start + (w + 2) * self.most, ends[text])
                for portion in range(0, len(at), 4096):
                    p = slice(portion, portion + 4096)
                    places = low[p, None] + np.arange(2 * self.most)
                    others = hashes[np.minimum(places, len(hashes) - 1)]
                    own = hashes[at[p], None]
                    mask = np.uint64(self.bins - 1)
                    smaller = (others < own) & ((others & mask) == (own & mask)) & (places < high[p, None])
                    least[p] |= ~smaller.any(axis=1)
            text, first, number = text[least], first[least], number[least]
        step = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        pairs = np.unique(np.stack([np.repeat(text, number), self.items[np.repeat(first, number) + step]]), axis=1)
        return pairs[0], pairs[1]


def _plain(texts: pa.Array) -> pa.RecordBatch:
    """The texts in lower case, with blanks in place of non-ASCII signs and around characters that are words."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()))
    words = pc.replace_substring_regex(pc.replace_substring_regex(lower, _OTHER_SIGNS, " "), _UNSPACED, r" \1 ")
    return pa.RecordBatch.from_arrays([words], ["text"])


def _words(plain: str) -> list[bytes]:
    return plain.encode().translate(_TO_WORDS).split()


def _shingles(text: str, size: int) -> list[bytes]:
    """The distinct runs of ``size`` words of a plain text, blanks around each word."""
    words = _words(text)
    if not words:
        return []
    return list({b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))})


class Signatures:
    """What the tasks need to find a block of items: signatures by size class, and the shingles."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        self.size = size
        self.ids = [item for item, _ in items]
        batch = _plain(pa.array([text for _, text in items], pa.large_string()))
        self.shingles = [_shingles(text, size) for text in batch.column("text").to_pylist()]
        by_class: dict[int, tuple[list, list]] = {}
        number = 0
        for _, offsets, data in text_slices(batch, "text"):
            hashes, runs = shingle_hashes(offsets, data, size)
            for part in np.split(hashes, np.cumsum(runs)[:-1]):
                own = np.unique(part)
                if len(own):
                    most = 0 if len(own) < SMALLEST_CLASS else 1 << len(own).bit_length()
                    if most:  # the smallest value of each bin
                        _, least = np.unique(own & np.uint64(2 * most - 1), return_index=True)
                        own = own[least]
                    values, numbers = by_class.setdefault(most, ([], []))
                    values.append(own)
                    numbers.append(np.full(len(own), number))
                number += 1
        self.classes = [SizeClass(most, np.concatenate(v), np.concatenate(n)) for most, (v, n) in by_class.items()]

    def found_in(self, batch: pa.RecordBatch, text: str, share: float) -> Iterator[tuple[int, int, float]]:
        """(row, item, share of the item's shingles) for the items that the rows hold."""
        plain = _plain(batch.column(text))
        for first, offsets, data in text_slices(plain, "text"):
            hashes, runs = shingle_hashes(offsets, data, self.size)
            pairs: dict[int, set[int]] = {}
            for of_size in self.classes:
                for row, item in zip(*of_size.candidates(hashes, runs), strict=True):
                    pairs.setdefault(first + int(row), set()).add(int(item))
            for row, items in sorted(pairs.items()):
                words = b" " + b" ".join(_words(plain.column("text")[row].as_py())) + b" "
                for item in sorted(items):
                    shingles = self.shingles[item]
                    part = sum(shingle in words for shingle in shingles) / len(shingles)
                    if part >= share:
                        yield row, self.ids[item], part


def _blocks(items: DataFrame, size: int) -> Iterator[Signatures]:
    """The signatures of all items, in blocks of bounded size; equal texts count as their smallest item_id."""
    texts = items.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield Signatures([(row.item_id, row.text) for row in sorted(rows, key=lambda r: r.text)], size)


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment for each test item that a document holds.

    ``items`` has item_id and text.  A document holds an item if it has at least
    ``share`` of the item's distinct shingles of ``shingle`` words; case and
    punctuation don't matter, and an item of fewer words is one shingle.  In
    scripts without blanks between words, each character is a word.  Null
    texts and texts without a word match nothing.  Items with equal text appear
    once, under the smallest id.  Other columns are ignored.

    The documents stay where they are; each block of items is one pass over them.
    """
    schema = "doc_id long, item_id long, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for signatures in _blocks(items, shingle):
        shared = docs.sparkSession.sparkContext.broadcast(signatures)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(shared.value.found_in(batch, "text", share))
                rows, numbers, parts = zip(*hits, strict=True) if hits else ((), (), ())
                ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(numbers, pa.int64()), pa.array(parts, pa.float64())], ["doc_id", "item_id", "containment"]
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no test item, by the rules of ``benchmark_matches``, unchanged."""
    for signatures in _blocks(items, shingle):
        shared = docs.sparkSession.sparkContext.broadcast(signatures)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in shared.value.found_in(batch, "text", share)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, T.StructType(docs.schema.fields))
    return docs
