"""Removing repeated runs of lines.

Documents are winnowed: the lines of a text are compared by hash, windows of
just enough words slide over them, and the least line of each window is a
fingerprint. A run that stands in two places has the same fingerprints in both.

A fingerprint brings along its surroundings, all windows that chose it. Where
these stand as a whole for the second time, they are repeated. Of each distinct
surroundings, the first place is searched window by window, so that a match
reaches as far up and down from the fingerprint as the texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import keep_table, quoted
from fleetlake.llm.words import SPACED, column_bytes, cut, hash_ranges, hash_stretches

#: Words of a repeated run that is worth deleting.
RUN_WORDS = 10


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hash and the number of words of every line.

    White space around and between the words of a line does not count.
    """
    data, at = column_bytes(texts)
    for words in cut(texts, SPACED):
        hashes, rows = words.hashes(), words.rows()
        breaks = np.flatnonzero(words.data == 0x0A)
        bounds = at[words.lo:words.hi + 1] - at[words.lo]
        # Lines are numbered over the block; a text begins a line of its own.
        before = np.searchsorted(breaks, bounds[:-1])
        counts = np.searchsorted(breaks, bounds[1:]) - before + 1
        first = np.concatenate([[0], np.cumsum(counts)])
        line = np.searchsorted(breaks, words.starts) - before[rows] + first[rows]
        sizes = np.bincount(line, minlength=first[-1])
        heads = np.concatenate([[0], np.cumsum(sizes)])
        digests = hash_ranges(hashes.view(np.uint8), 8 * heads[:-1], 8 * heads[1:]).view(np.int64)
        for row in range(words.hi - words.lo):
            own = slice(first[row], first[row + 1])
            yield digests[own], sizes[own]


def _stretches(sizes: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the shortest stretches of at least ``run_words`` words from each line on and up to each line."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    lines = np.arange(len(total))
    ends = np.searchsorted(total, total + run_words)
    starts = np.searchsorted(total, total - run_words, "right") - 1
    onward, upward = ends < len(total), starts >= 0
    both = np.concatenate([np.stack([lines, ends])[:, onward], np.stack([starts, lines])[:, upward]], axis=1)
    return tuple(np.unique(both, axis=1))


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The line with the least hash in each window ``starts[i]:ends[i]`` (the first of equals)."""
    lengths, best, span = ends - starts, np.arange(len(hashes)), 1
    found = np.empty(len(starts), np.int64)
    while span <= len(hashes):
        # Two spans, which may overlap, make up a window of this length.
        own = np.flatnonzero((lengths >= span) & (lengths < 2 * span))
        first, second = best[starts[own]], best[ends[own] - span]
        found[own] = np.where(hashes[second] < hashes[first], second, first)
        first, second = best[:-span], best[span:]
        best = np.where(hashes[second] < hashes[first], second, first)
        span *= 2
    return found


def _winnow(hashes: np.ndarray, sizes: np.ndarray, run_words: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """(hash, start, end) of the surroundings of each fingerprint and of the windows, and where the windows of each begin."""
    starts, ends = _stretches(sizes, run_words)
    # Blank lines are everywhere and tell nothing.
    chosen = _fingerprints(np.where(sizes > 0, hashes, np.iinfo(np.int64).max), starts, ends)
    heads = np.flatnonzero(np.diff(chosen, prepend=-1))
    tails = np.append(heads[1:], len(chosen))
    around = starts[heads], ends[tails - 1] if len(heads) else heads
    return ([hash_stretches(hashes, *around).view(np.int64), *around], [hash_stretches(hashes, starts, ends).view(np.int64), starts, ends], heads)


def _places(parts: list[list[np.ndarray]], *more: pa.Array) -> pa.StructArray:
    """(digest, start, end) of all ``parts``, with the column ``windows`` if given."""
    columns = [np.concatenate([np.zeros(0, np.int64), *[part[k] for part in parts]]) for k in range(3)]
    kinds = pa.int64(), pa.int32(), pa.int32()
    return pa.StructArray.from_arrays([*[pa.array(c, kind) for c, kind in zip(columns, kinds)], *more], ["digest", "start", "end", "windows"][:3 + len(more)])


def _offsets(sizes: list[int]) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def _repeats(places: DataFrame) -> DataFrame:
    """Those of ``places`` (digest, doc, start, end) whose digest stands at an earlier place, as doc, start and end."""
    rows = places.select("digest", F.struct("doc", "start").alias("place"), "end")
    firsts = rows.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(firsts, "digest").where("place <> first").select("place.doc", "place.start", "end")


def repeated_lines(docs: DataFrame, key: list[str], text: str, run_words: int = RUN_WORDS) -> DataFrame:
    """The lines of each document that repeat earlier ones.

    Returns the ``key`` columns in the struct ``doc`` and ``repeated``, which
    tells for each line up to the last repeated one whether it is repeated, for
    the documents that have any. A repeated run has at least ``run_words``
    words and equals lines that come first in the order of key and line; the
    first occurrence stays. Each key must be on one row only. Null texts have
    no lines.
    """
    rows = docs.select(F.struct(*[F.col(quoted(k)) for k in key]).alias("doc"), F.col(quoted(text)).alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, windows, counts, within = [], [], [], []
            for own, words in _lines(batch.column(1)):
                outer, inner, heads = _winnow(own, words, run_words)
                around.append(outer)
                windows.append(inner)
                counts.append(len(heads))
                within.append(np.diff(np.append(heads, len(inner[0]))))
            inner = pa.ListArray.from_arrays(_offsets(np.concatenate([np.zeros(0, np.int64), *within])), _places(windows))
            found = pa.ListArray.from_arrays(_offsets(counts), _places(around, inner))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc", "found"])

    place = "digest:bigint,start:int,end:int"
    known = keep_table(rows.mapInArrow(read, f"doc {doc_type}, found array<struct<{place},windows:array<struct<{place}>>>>"), "lines")
    prints = known.select("doc", F.inline("found"))
    distinct = prints.groupBy("digest").agg(F.min(F.struct("doc", "start", "windows")).alias("first"))
    windows = keep_table(distinct.select("first.doc", F.inline("first.windows")), "line-windows")
    later = _repeats(prints).unionByName(_repeats(windows)).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = []
            for found in batch.column(1):
                starts, ends = (x.to_numpy() for x in found.values.flatten())
                size = ends.max() + 1
                repeated.append(np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(repeated, pa.list_(pa.bool_()))], names=["doc", "repeated"])

    return later.mapInArrow(cover, f"doc {doc_type}, repeated array<boolean>")


def drop_repeated_lines(docs: DataFrame, key: str, text: str, run_words: int = RUN_WORDS) -> DataFrame:
    """Each row of ``docs``, whole in the struct ``doc``, with ``kept_text`` and ``n_removed`` lines.

    Rows that repeat key and text are one document, and all get its result.
    Null texts stay null; a text of which every line is repeated becomes empty.
    """
    mark = [F.xxhash64(quoted(key), quoted(text)).alias("mark"), F.hash(quoted(text), quoted(key)).alias("check")]
    rows = docs.select(F.struct("*").alias("doc"), F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"), *mark)
    single = rows.select("key", "mark", "check", "text").dropDuplicates(["mark", "check"])
    repeats = repeated_lines(single, ["key", "mark", "check"], "text", run_words).select("doc.mark", "doc.check", "repeated")
    lines = F.arrays_zip(F.split("text", "\n", -1).alias("line"), F.col("repeated"))
    kept = F.array_join(F.transform(F.filter(lines, lambda x: ~F.coalesce(x["repeated"], F.lit(False))), lambda x: x["line"]), "\n")
    return rows.join(repeats, ["mark", "check"], "left").select(
        "doc", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
        F.coalesce(F.size(F.filter("repeated", lambda x: x)), F.lit(0)).alias("n_removed"))
