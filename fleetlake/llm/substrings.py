"""Removing word sequences that an earlier document holds, with compressed FM-indexes.

Segments of text meet in shards by content (see ``anchors``). Each shard keeps
its segments as an FM-index: the Burrows-Wheeler transform in a wavelet matrix
of packed bits. The segments are streamed backwards through it; from the suffix
range of each window it tells the smallest document with these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.llm.anchors import Segments, repeats
from fleetlake.llm.frames import quoted
from fleetlake.llm.words import SPACED, cut, ranges

#: Consecutive words that count as a repeat.
WINDOW = 13
#: Words that choose the anchor of a window.
ANCHOR = 5


class FmIndex:
    """Finds patterns of up to ``depth`` symbols in a text of symbols from 1; 0 separates texts."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, span = text.astype(np.int64), 1
        while span < depth:
            step = min(span, depth - span)
            joined = rank * (int(rank.max()) + 1) + np.append(rank[step:], np.zeros(step, np.int64))
            rank, span = np.unique(joined, return_inverse=True)[1], span + step
        self.suffixes = np.argsort(rank, kind="stable")
        rank = rank[self.suffixes]
        heads = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
        #: For each suffix, the range of those that begin with the same ``depth`` symbols.
        self.low = np.repeat(heads, np.diff(np.append(heads, len(text))))
        self.high = np.repeat(np.append(heads[1:], len(text)), np.diff(np.append(heads, len(text))))
        self.heads = heads
        counts = np.bincount(text)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        last = text[self.suffixes - 1]
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(text.max()).bit_length()))):
            bits = (last >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((shift, packed, ones, len(bits) - int(bits.sum())))
            last = np.concatenate([last[~bits], last[bits]])
        self.starts = self._place(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of each symbol comes to lie below the last level."""
        for shift, packed, ones, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            one = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbols >> shift & 1, zeros + one, at - one)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with one more symbol in front."""
        base = self.before[symbols] - self.starts[symbols]
        return base + self._place(symbols, low), base + self._place(symbols, high)


def _earlier(segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of each segment that a smaller document holds too."""
    symbols = np.unique(segments.words, return_inverse=True)[1] + 1
    lengths = np.diff(segments.first)
    begins = segments.first[:-1] + np.arange(len(lengths))  # with a separator behind each segment
    text = np.zeros(len(symbols) + len(lengths), np.int64)
    text[ranges(begins, lengths)] = symbols
    index = FmIndex(text, WINDOW)
    owner = np.repeat(segments.doc, lengths + 1)
    smallest = np.minimum.reduceat(owner[index.suffixes], index.heads)
    found = []
    at = lengths - 1
    live = np.arange(len(lengths))
    low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(text))
    while len(live):
        low[live], high[live] = index.extend(text[begins[live] + at[live]], low[live], high[live])
        full = live[at[live] <= lengths[live] - WINDOW]
        # A full window; the next one leaves its last word, as the range for WINDOW words does.
        high[full], low[full] = index.high[low[full]], index.low[low[full]]
        other = smallest[np.searchsorted(index.heads, low[full])]
        earlier = other < segments.doc[full]
        found.append((full[earlier], at[full[earlier]], at[full[earlier]] + WINDOW, other[earlier]))
        at[live] -= 1
        live = live[at[live] >= 0]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their ``spans``."""
    for batch in batches:
        marks, spans, kept, sizes, removed = batch.column(2).to_numpy(), batch.column(3), [], [], []
        for words in cut(batch.column(1), SPACED):
            data = words.data.tobytes()
            for row in range(words.hi - words.lo):
                own = slice(words.first[row], words.first[row + 1])
                starts, ends = words.starts[own], words.ends[own]
                gone = np.zeros(len(starts) + 1, np.int64)
                for span in spans[words.lo + row].as_py() or ():
                    if span["mark"] == marks[words.lo + row]:
                        gone[span["start"]] += 1
                        gone[span["end"]] -= 1
                stays = np.cumsum(gone)[:-1] == 0
                kept.append(b" ".join([data[a:b] for a, b in zip(starts[stays].tolist(), ends[stays].tolist())]))
                sizes.append(len(starts))
                removed.append(len(starts) - int(stays.sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], names=["key", "n_words", "n_removed", "kept_text"])


def drop_repeated_words(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's text without the words that an earlier document holds in the same sequence.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left, joined by one space. A word goes if it is in a window of ``WINDOW``
    words that also starts in a document with a smaller ``key`` (a whole
    number); this is judged on the input, so it does not matter what else goes.
    Rows that repeat a key are one document and take nothing from each other.
    Null keys come last. Null and empty texts have no words.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(quoted(key)).cast("bigint"), last).alias("doc"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    spans = repeats(rows, WINDOW, ANCHOR, _earlier).groupBy("doc").agg(F.collect_set(F.struct("mark", "start", "end")).alias("spans"))
    joined = rows.join(spans, "doc", "left").select(F.nullif("doc", last).alias("key"), "text", F.xxhash64("text").alias("mark"), "spans")
    schema = T.StructType.fromDDL("key bigint, n_words bigint, n_removed bigint, kept_text string")
    return joined.mapInArrow(_cut_out, schema).withColumnRenamed("key", key)

