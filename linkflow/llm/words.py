"""Finding and hashing the words of many texts at once, with array operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linkflow.llm.tables import SLICE_BYTES

_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit words with their bits spread, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, SLICE_BYTES + 1)
            steps = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            steps[0][0] = steps[1][0] = 1
            self.up, self.down = map(np.multiply.accumulate, steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` gets the hash of any run of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers.upto(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, the same wherever the run stands."""
    return mixed((sums[stops] - sums[begins]) * _powers.upto(len(sums))[1][begins])


class Words(NamedTuple):
    hashes: np.ndarray
    begins: np.ndarray
    stops: np.ndarray
    counts: np.ndarray  #: how many words each text has


def find_words(offsets: np.ndarray, data: np.ndarray, inside: np.ndarray) -> Words:
    """The words of all texts: runs of bytes for which the table ``inside`` (256 entries) is true."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets) - 1, np.int64))
    inside = inside[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]  # a word ends with its text
    stops[edges - 1] = inside[edges - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(run_hashes(prefix_sums(data), begins, stops), begins, stops, np.diff(np.searchsorted(begins, offsets)))
