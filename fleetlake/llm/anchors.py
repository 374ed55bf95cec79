"""Word positions that equal passages share, chosen by content alone.

Of every window of words, the short run with the smallest hash is its anchor.
Two equal windows have the same anchor, so only passages around anchors that
several documents hold need to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import keep_table
from fleetlake.llm.words import SPACED, Words, cut, hash_ranges, hash_runs, ranges, window_minima


def anchors(words: Words, hashes: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each window, its anchor, the hash of the anchor's run), by word of the block.

    Windows do not reach over the end of a row.
    """
    grams = hash_runs(hashes, run)
    best = window_minima(grams, window - run + 1)
    rows = words.rows()
    starts = np.flatnonzero(rows[:len(best)] == rows[window - 1:window - 1 + len(best)]) if len(best) else best
    return starts, best[starts], grams[best[starts]]


def shared_anchors(docs: DataFrame, window: int, run: int) -> DataFrame:
    """(doc, at): for each document, the words at which its anchors shared with other documents begin.

    ``docs`` has a long ``doc``, one row for each, and ``text``. All
    occurrences of an anchor lie next to each other in the sorted table, which
    is cut into even parts, so a very frequent one is spread over many tasks.
    The first and the last anchor of a part count as shared, as the
    neighbouring parts may hold them too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for words in cut(batch.column(1), SPACED):
                _, at, gram = anchors(words, words.hashes(), window, run)
                new = np.flatnonzero(np.diff(at, prepend=-1))
                at, gram = at[new], gram[new]
                row = words.rows()[at]
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(docs[words.lo + row]),
                                                  pa.array((at - words.first[row]).astype(np.int32))], names=["gram", "doc", "at"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True  # the run of equal anchors at the end of the last batch: its hash, document, rows, whether shared

        def rows(docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(at)], names=["doc", "at"])

        for batch in batches:
            if not batch.num_rows:
                continue
            gram, doc, at = (batch.column(k).to_numpy() for k in range(3))
            heads = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
            sizes = np.diff(np.append(heads, len(gram)))
            shared = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
            if held and held[0] == gram[0]:
                shared[0] |= held[3] or held[1] != doc[0]
                if shared[0] and not held[3]:
                    yield from held[2]
                held = (held[0], held[1], [] if shared[0] else held[2], bool(shared[0]))
            else:
                held = None
            shared[0] |= first
            first = False
            last = slice(heads[-1], None)
            if not shared[-1]:  # more of it may follow
                kept = held[2] if held and len(heads) == 1 else []
                held = (gram[-1], doc[-1], [*kept, rows(doc[last], at[last])], False)
            else:
                held = (gram[-1], doc[-1], [], True)
            keep = np.repeat(shared, sizes)
            yield rows(doc[keep], at[keep])
        if held:
            yield from held[2]

    found = docs.select("doc", "text").mapInArrow(read, "gram bigint, doc bigint, at int")
    return found.repartitionByRange("gram", "doc").sortWithinPartitions("gram", "doc").mapInArrow(compare, "doc bigint, at int")


#: Words of distinct segments that are compared at a time, but for those around one anchor.
BLOCK_WORDS = 2 << 20
SEGMENT = "gram bigint, key bigint, doc bigint, mark bigint, start int, anchor int, words binary"
REPEAT = "doc bigint, mark bigint, start int, end int, other bigint"


def _segments(docs: DataFrame, window: int, run: int) -> DataFrame:
    """The words around every shared anchor: all windows that it is the anchor of."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, mark = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            marks = batch.column(3)
            marked = np.repeat(np.arange(len(marks)), pc.list_value_length(marks).to_numpy()) << 32 | marks.flatten().to_numpy()
            for words in cut(batch.column(1), SPACED):
                hashes, rows = words.hashes(), words.rows()
                start, at, gram = anchors(words, hashes, window, run)
                shared = np.isin((rows[at] + words.lo) << 32 | at - words.first[rows[at]], marked)
                start, at, gram = start[shared], at[shared], gram[shared]
                if not len(start):
                    continue
                heads = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(start) != 1)]))
                tails = np.append(heads[1:], len(start)) - 1
                first, length = start[heads], start[tails] - start[heads] + window
                codes = (hashes >> np.uint64(32)).astype(np.uint32)[ranges(first, length)]
                bounds = 4 * np.concatenate([[0], np.cumsum(length)])
                row = rows[first]
                place = first - words.first[row]
                keys = hash_ranges(codes.view(np.uint8), bounds[:-1], bounds[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[heads].view(np.int64)), pa.array(keys.view(np.int64)), pa.array(docs[words.lo + row]), pa.array(mark[words.lo + row]),
                     pa.array(place.astype(np.int32)), pa.array((at[heads] - first).astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(codes)])],
                    names=["gram", "key", "doc", "mark", "start", "anchor", "words"])

    marks = keep_table(shared_anchors(docs, window, run), "anchors").groupBy("doc").agg(F.collect_list("at").alias("marks"))
    return docs.join(marks, "doc").select("doc", "text", F.xxhash64("text").alias("mark"), "marks").mapInArrow(read, SEGMENT)


@dataclass
class Segments:
    """Distinct segments: words one after another, where each begins, its anchor there, and its smallest document."""

    words: np.ndarray
    first: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray


def repeats(docs: DataFrame, window: int, run: int, compare: Callable[[Segments], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """(doc, mark, start, end, other): word ranges that repeat those of a smaller document ``other``.

    ``docs`` has a long ``doc`` and ``text``; ``mark`` is the text's hash and
    tells rows of one ``doc`` apart. Of equal segments only the one in the
    smallest document is looked into by ``compare``, which gives (segment,
    start, end, other) for what repeats in it; all windows of the others are
    repeats of that one. So what a task holds does not grow with the copies.

    Words are compared by 32 bits of their hash.
    """

    def run_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, size = (None, None, None), [], 0  # anchor, segment and its smallest document

        def rows(doc, mark, start, end, other) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(mark), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(other)],
                                              names=["doc", "mark", "start", "end", "other"])

        def found() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            gram, key, doc, mark, start, anchor = (table[k].to_numpy() for k in range(6))
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(gram) != 0) | (np.diff(key) != 0)]))
            words = table["words"].combine_chunks().take(pa.array(heads))
            lengths = pc.binary_length(words).to_numpy() // 4
            flat = np.frombuffer(b"".join(words.to_pylist()), np.uint32)
            segment, begin, end, other = compare(Segments(flat, np.concatenate([[0], np.cumsum(lengths)]), anchor[heads], doc[heads]))
            # The smallest document may hold the segment several times.
            uses = np.diff(np.append(heads, len(gram)))[segment]
            use = ranges(heads[segment], uses)
            yield rows(doc[use], mark[use], start[use] + np.repeat(begin, uses), start[use] + np.repeat(end, uses), np.repeat(other, uses))

        for batch in batches:
            if not batch.num_rows:
                continue
            gram, key, doc, mark, start = (batch.column(k).to_numpy() for k in range(5))
            new = np.concatenate([[(gram[0], key[0]) != last[:2]], (np.diff(gram) != 0) | (np.diff(key) != 0)])
            least = np.where(new, doc, 0)
            if not new[0]:
                least[0] = last[2]
            least = least[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            copy = doc > least
            if copy.any():
                end = start + pc.binary_length(batch.column(6)).to_numpy() // 4
                yield rows(doc[copy], mark[copy], start[copy], end[copy], least[copy])
            turn = np.flatnonzero(np.diff(gram, prepend=gram[0] if last[0] is None else last[0]))
            whole = int(turn[-1]) if len(turn) else 0
            keep = pa.array(~copy)
            if len(turn) and size + whole * window > BLOCK_WORDS:
                held.append(batch.slice(0, whole).filter(keep.slice(0, whole)))
                yield from found()
                held, size = [batch.slice(whole).filter(keep.slice(whole))], 0
            else:
                held.append(batch.filter(keep))
            size += held[-1].num_rows * 2 * window
            last = (gram[-1], key[-1], least[-1])
        yield from found()

    segments = _segments(docs, window, run).repartition("gram").sortWithinPartitions("gram", "key", "doc")
    return segments.mapInArrow(run_, REPEAT)
