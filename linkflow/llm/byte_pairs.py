"""Byte-level BPE: encoding by replaying the merges over all distinct pieces, and decoding.

The distinct pieces of many documents are encoded together.  An inverted index
leads from each token pair to the places where it stands; merges are applied in
rank order, each to all places of its pair, and only the neighbours of a merged
place enter the index anew.  The ids equal those that encoding every piece for
itself would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.llm.tables import text_slices

#: How byte-level BPE vocabularies of this family cut a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text that are encoded together; a longer text is encoded alone.
BYTES_AT_ONCE = 5 << 20

_SPACES = [chr(c) for c in (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: ASCII white space, and the last two bytes of a text that may end in white space of any kind.
_SPACE = np.zeros(256, bool)
_SPACE_ENDS = np.zeros((256, 256), bool)
for _raw in map(str.encode, _SPACES):
    _SPACE[_raw[0]] |= len(_raw) == 1
    _SPACE_ENDS[_raw[-2] if len(_raw) > 1 else slice(None), _raw[-1]] = True


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: base64 of the token's bytes, blank, rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """What a vocabulary merges: the rank of the token that two neighbouring tokens make.

    Tokens are known by their ranks.  ``gap`` stands for no token; nothing
    merges with it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.gap = max(ranks.values(), default=0) + 1
        pairs = [
            (ranks[token[:cut]] * (self.gap + 1) + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs, self.made = np.array([(-1, -1), *sorted(pairs)], np.int64).T.copy()
        self.whole, self.ranks = pa.array(ranks, pa.large_binary()), np.array([*ranks.values()], np.int64)
        self.of_byte = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)])
        left, right = np.divmod(self.pairs, self.gap + 1)
        #: Tokens that may merge into one of lower rank than their own.
        self.early = set(np.maximum(left, right)[np.maximum(left, right) > self.made].tolist())

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each pair makes, -1 if nothing."""
        pair = left * (self.gap + 1) + right
        at = np.searchsorted(self.pairs, pair, "right") - 1
        return np.where(self.pairs[at] == pair, self.made[at], -1)


def replay_merges(pieces: Iterable[bytes], ranks: dict[bytes, int]) -> dict[bytes, tuple[int, ...]]:
    """The token ids of each distinct piece; the empty piece has none."""
    distinct = pa.array(dict.fromkeys(pieces), pa.large_binary())
    return dict(zip(distinct.to_pylist(), map(tuple, merged(distinct, Merges(ranks)).to_pylist()), strict=True))


def merged(words: pa.LargeBinaryArray, merges: Merges) -> pa.ListArray:
    """The token ids of each word.  Words should be distinct: each is worked on for itself."""
    if not len(words):
        return pa.array([], pa.list_(pa.int32()))
    offsets, data = spans(words)
    whole = pc.index_in(words, value_set=merges.whole).fill_null(-1).to_numpy()
    # All words lie in one row of tokens, with a gap after each; a word that is a token stands there as such.
    single = whole >= 0
    lengths = np.where(single, 1, np.diff(offsets)) + 1
    gaps = np.cumsum(lengths) - 1
    tokens = np.full(gaps[-1] + 1, merges.gap)
    spelled = np.repeat(~single, lengths)
    spelled[gaps] = False
    tokens[spelled] = merges.of_byte[data[np.repeat(~single, np.diff(offsets))]]
    tokens[gaps[single] - 1] = merges.ranks[whole[single]]
    if tokens.min() < 0:
        raise ValueError("the vocabulary lacks a byte of the text")
    after = np.arange(1, len(tokens) + 1)
    before = np.arange(-1, len(tokens) - 1)
    made = np.append(merges(tokens[:-1], tokens[1:]), -1)  # by the pair that begins at each place
    # The inverted index: the rank of what a pair makes leads to the places of the pair.
    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enter(places: np.ndarray) -> None:
        places = places[made[places] >= 0]
        if not len(places):
            return
        places = places[np.argsort(made[places], kind="stable")]
        rank = made[places]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(places)]
        for first, last, new in zip(cuts, cuts[1:], rank[cuts[:-1]].tolist(), strict=False):
            if new not in index:
                index[new] = []
                heappush(queue, new)
            index[new].append(places[first:last])

    enter(np.arange(len(tokens)))
    while queue:
        rank = heappop(queue)
        waiting = index.pop(rank)
        at = waiting[0] if len(waiting) == 1 else np.unique(np.concatenate(waiting))
        at = at[made[at] == rank]
        touching = after[at[:-1]] == at[1:]
        if touching.any():  # of places that overlap, every other one merges
            run = np.arange(len(at))
            begin = np.maximum.accumulate(np.where(np.append(False, touching), 0, run))
            at = at[(run - begin) % 2 == 0]
        if rank in merges.early and len(at) > 1:
            # A merge may make way for one of lower rank; places after it in the same word wait for that.
            previous = before[at]
            merged = np.append(False, after[after[at[:-1]]] == at[1:])
            ahead = merges(np.full(len(at), rank), tokens[after[after[at]]])
            behind = merges(np.where(merged, rank, tokens[previous]), np.full(len(at), rank))
            lower = ((ahead >= 0) & (ahead < rank)) | ((behind >= 0) & (behind < rank))
            if lower.any():
                word = np.searchsorted(gaps, at)
                so_far = np.cumsum(lower) - lower
                held = so_far > so_far[np.searchsorted(word, word)]
                if held.any():
                    index[rank] = [at[held]]
                    heappush(queue, rank)
                    at = at[~held]
        right = after[at]
        follower = after[right]
        tokens[at], tokens[right], made[right] = rank, merges.gap, -1
        after[at], before[follower] = follower, at
        # Only the two pairs that the new token forms with its neighbours enter the index anew.
        touched = np.concatenate((at, before[at]))
        touched = touched[touched >= 0]
        made[touched] = merges(tokens[touched], tokens[after[touched]])
        enter(touched)
    left = tokens != merges.gap
    return lists(np.cumsum(left)[gaps], tokens[left])


def spans(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets of the texts, from 0 on, and their bytes, one text after the other."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def lists(ends: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive values as lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values).cast(pa.int32()))


class Encoder:
    """Encodes many texts at a time.

    A piece never goes on from a visible character to white space, so a text may
    be cut there first: each stretch (white space and the word after it) always
    gives the same ids, and only distinct stretches are split into pieces.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merges = Merges(ranks)
        self.pattern = pattern
        tokens = dict(map(reversed, ranks.items()))
        self.tokens = pa.array(map(tokens.get, range(self.merges.gap)), pa.large_binary())

    def encode(self, texts: Sequence[str | None]) -> Iterator[list[int]]:
        """The ids of each text, one text after the other."""
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
        for _, offsets, data in text_slices(batch, "text", 1 << 16):
            for ids in self.encode_all(offsets, data):
                yield ids.as_py()

    def encode_all(self, offsets: np.ndarray, data: np.ndarray) -> pa.ListArray:
        """The ids of each text; the texts' UTF-8 lies in ``data``, cut at ``offsets``."""
        cut = np.append(_SPACE[data], True)
        spaces = np.flatnonzero(cut[2:-1]) + 2
        cut[spaces] = ~_SPACE_ENDS[data[spaces - 2], data[spaces - 1]]
        cut[1:2] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        stretches = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        coded = stretches.dictionary_encode()
        ids = self._ids(coded.dictionary).take(coded.indices)
        return lists(ids.offsets.to_numpy()[np.searchsorted(cuts, offsets[1:])], ids.flatten())

    def decode_all(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """The bytes that each text's ids stand for."""
        ends, data = spans(self.tokens.take(ids.flatten()))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[ids.offsets.to_numpy()]), pa.py_buffer(data)])

    def _ids(self, stretches: pa.LargeBinaryArray) -> pa.ListArray:
        split = regex.compile(self.pattern).findall
        pieces, ends = [], []
        for stretch in stretches.cast(pa.large_string()).to_pylist():
            pieces += split(stretch)
            ends.append(len(pieces))
        coded = pa.array(pieces, pa.large_string()).cast(pa.large_binary()).dictionary_encode()
        ids = merged(coded.dictionary, self.merges).take(coded.indices)
        return lists(ids.offsets.to_numpy()[ends], ids.flatten())


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN, decoded: str | None = None
) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each whole text, without special tokens.

    A null or empty text has no ids.  ``ids`` replaces a column of that name.
    ``decoded`` names a further column for the bytes that the ids decode to; to
    check the round trip there takes no second pass of the ids through Python.
    The vocabulary (``ranks``) is sent to every task; its size doesn't depend
    on the documents.  Texts stay where they are: nothing is shuffled.
    """
    docs = docs.drop("ids", *([decoded] if decoded else []))
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))
    more = [T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)]
    if decoded:
        more.append(T.StructField(decoded, T.BinaryType(), False))
    schema = T.StructType([*docs.schema.fields, *more])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first, offsets, data in text_slices(whole, text, BYTES_AT_ONCE, whole.num_rows):
                batch = whole.slice(first, len(offsets) - 1)
                ids = shared.value.encode_all(offsets, data)
                back = [shared.value.decode_all(ids).cast(pa.binary())] if decoded else []
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, *back], schema.names)

    return docs.mapInArrow(run, schema)


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function of an ``array<int>`` column that gives the bytes its ids stand for.

    No ids give no bytes, null gives null.  An id outside the vocabulary is an
    error: it would be lost without a trace.
    """
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    @F.arrow_udf(T.BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        token = shared.value.__getitem__
        # A few texts at a time, as ids take far more room in Python than in Arrow.
        parts = (ids.slice(first, 100).to_pylist() for first in range(0, len(ids), 100))
        return pa.array((None if x is None else b"".join(map(token, x)) for part in parts for x in part), pa.binary())

    return decode


def joined(ids: Column) -> Column:
    """The ids in decimal, joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
