"""Words of text columns as numpy arrays, cut and hashed without a Python object per word.

Operators that walk every word of a corpus read Arrow batches: the UTF-8 bytes
of a whole column are classified and hashed at once, in blocks of whole texts.
A word is known by a 64-bit hash of its bytes, so equal words meet across
tasks without a shared vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are cut together; one longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Everything but ASCII white space belongs to a word.
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Digits, letters and all bytes of non-ASCII characters belong to a word.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) \
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[starts[i]:ends[i]]``; ranges are in order."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK_BYTES, "right")))
        n = int(ends[j - 1]) - a
        up, down = (_UP, _DOWN) if n <= BLOCK_BYTES else (_powers(_BASE, n + 1), _DOWN)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data[a:a + n]] * up[:n], out=sums[1:])
        first = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[first]) * down[first]
        i = j
    return mix(out)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive hashes."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def hash_stretches(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``hashes[starts[i]:ends[i]]``; they may overlap and have any length."""
    n = len(hashes)
    up, down = (_UP, _DOWN) if n <= BLOCK_BYTES else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
    sums = np.zeros(n + 1, np.uint64)
    # The hash of nothing is 0; one more makes it count.
    np.cumsum((hashes.view(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of rows ``lo`` to ``hi`` of a column.

    Word ``i`` is ``data[starts[i]:ends[i]]``; those of row ``lo + r`` are
    ``first[r]`` to ``first[r + 1]``.
    """

    lo: int
    hi: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word, counted from ``lo``."""
        return np.repeat(np.arange(self.hi - self.lo), np.diff(self.first))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row's begin; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at


def cut(column: pa.Array, word: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """Cut whole texts into words of the byte class ``word``, block by block."""
    data, at = column_bytes(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + BLOCK_BYTES, "right")) - 1)
        block = data[at[lo]:at[hi]]
        if lower:
            block = LOWER[block]
        bounds = at[lo:hi + 1] - at[lo]
        inside = word[block]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        filled = bounds[:-1] < bounds[1:]
        heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
        begins[heads], stops[tails] = inside[heads], inside[tails]
        starts = np.flatnonzero(begins)
        yield Words(lo, hi, block, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))
        lo = hi


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the position of its smallest (the leftmost of equals)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best = np.arange(n)
    low = values[:n].copy()
    for k in range(1, width):
        other = values[k:k + n]
        less = other < low
        low[less] = other[less]
        best[less] = np.flatnonzero(less) + k
    return best


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``starts[i] .. starts[i] + lengths[i]``, one after another."""
    total = int(lengths.sum())
    shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(starts) else starts
    return np.arange(total) + np.repeat(shift, lengths)
