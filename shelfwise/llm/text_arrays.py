"""Whole texts as NumPy arrays: bytes, word hashes and word shingles of an Arrow batch.

The functions work on the UTF-8 bytes of a batch at once, so their cost is a
few vector operations per byte instead of Python work per word.  Words are
runs of bytes other than the space and the controls 9 to 13, with A-Z read as
a-z.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once.  A longer text is handled alone.
BLOCK_BYTES = 2 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _FOLDED_VALUES[97:123]
_BASE = 0x5851F42D4C957F2D
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _powers_of_base(n: int, sign: int) -> np.ndarray:
    if len(_powers[sign]) < n:
        base = _BASE if sign > 0 else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends in them (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into row ranges of about ``most`` bytes: first row, end row, bytes, bounds."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~WHITE_SPACE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[cuts] = inside[1:-1][cuts]  # words end with their text
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _powers_of_base(len(data), 1), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of_base(len(data) + 1, -1)[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and for each text the index of its first word."""
    starts, ends, first = word_bounds(data, bounds)
    return span_hashes(data, starts, ends), first


def _shingle_factors(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, whichever texts they are from."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k, factor in enumerate(_shingle_factors(size) if len(runs) else ()):
        runs += words[k : k + len(runs)] * factor
    return mix(runs)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    runs, factors = run_hashes(words, size), _shingle_factors(size)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield mix(np.array([(words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64)) if b > a else runs[:0]


class HashIndex:
    """Finds 64-bit hashes in a fixed set of them, a few vector operations per lookup.

    Each hash has a slot in a table; hashes whose slot is taken move on to the
    next table, which is addressed by other bits.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(np.asarray(hashes, np.uint64), np.uint64(0))
        self.slots = max(16, int(len(self.hashes) * 8).bit_length())
        self.tables: list[np.ndarray] = []
        left = np.arange(len(hashes))
        while len(left):
            slots = self._slots(self.hashes[left], len(self.tables))
            table = np.full(1 << self.slots, len(hashes), np.int32)
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def _slots(self, hashes: np.ndarray, level: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level)) if level else hashes) >> np.uint64(64 - self.slots)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the set, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        missing = slice(None)
        for level, table in enumerate(self.tables):
            at = table[self._slots(hashes[missing], level)]
            hit = (self.hashes[at] == hashes[missing]) & (at < len(self.hashes) - 1)
            if level:
                found[missing[hit]] = at[hit]
                missing = missing[~hit]
            else:
                found[hit] = at[hit]
                missing = np.flatnonzero(~hit)
        return found
