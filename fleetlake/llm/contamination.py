"""Finding benchmark passages in training documents with suffix arrays.

The documents that a task reads at a time are a shard. Its suffixes are sorted
by their words, and the suffixes of all benchmark items are looked up there by
binary search, so every verbatim match and its place is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import annotate, keep_table, quoted
from fleetlake.llm.words import ALPHANUMERIC, cut, ranges

#: Words of a benchmark item that, found together, are a match.
WINDOW = 13
#: Text bytes of benchmark items that are sent to the tasks at once; more items take more passes.
ITEMS_BYTES = 16 << 20
#: Words that a shard holds at most, but for one longer document.
SHARD_WORDS = 4 << 20
#: Places in a shard and in the items that are compared at once.
PAIRS = 1 << 21


@dataclass
class Items:
    """Benchmark items as word numbers, with their distinct windows.

    ``windows`` has a row for each distinct window, filled up with -1;
    occurrence ``k`` of window ``w`` in the items, for ``k`` from ``first[w]``
    to ``first[w + 1]``, is at word ``place[k]`` of item ``item[k]``, between
    the words ``before[k]`` and ``after[k]`` (-2 where no other window is).
    """

    ids: pa.Array
    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _prepare(ids: pa.Array, texts: pa.Array) -> Items:
    hashes, item, place, size = [], [], [], []
    for words in cut(texts, ALPHANUMERIC, lower=True):
        hashes.append(words.hashes())
        n = np.diff(words.first)
        item.append(words.rows() + words.lo)
        place.append(ranges(np.zeros(len(n), np.int64), n))
        size.append(np.repeat(n, n))
    hashes, item, place, size = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, item, place, size))
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    starts = np.flatnonzero((place + WINDOW <= size) | (place == 0))
    lengths = np.minimum(size[starts], WINDOW)
    numbers = np.append(numbers, np.zeros(WINDOW, np.int64))
    windows = np.where(np.arange(WINDOW) < lengths[:, None], numbers[starts[:, None] + np.arange(WINDOW)], -1).astype(np.int32)
    before = np.where(place[starts] > 0, numbers[starts - 1], -2)
    after = np.where(place[starts] + WINDOW < size[starts], numbers[starts + lengths], -2)
    windows, of = np.unique(windows.reshape(-1, WINDOW), axis=0, return_inverse=True)
    order = np.argsort(of, kind="stable")
    return Items(ids, vocabulary, windows, (windows >= 0).sum(axis=1), np.searchsorted(of[order], np.arange(len(windows) + 1)),
                 item[starts][order], place[starts][order], before[order], after[order])


def _item_groups(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[Items, bool]]:
    """The items, in groups of bounded size, and whether a group is the last."""
    rows = benchmark.select(F.col(quoted(item)).alias("item"), F.col(quoted(text)).cast("string").alias("text")).where("text IS NOT NULL")
    kind = pa.int64() if rows.schema["item"].dataType.typeName() in ("long", "integer", "short", "byte") else pa.string()
    ids, texts, held = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row.item)
        texts.append(row.text)
        held += len(row.text.encode())
        if held > ITEMS_BYTES:
            yield _prepare(pa.array(ids, kind), pa.array(texts, pa.string())), False
            ids, texts, held = [], [], 0
    yield _prepare(pa.array(ids, kind), pa.array(texts, pa.string())), True


def _suffix_array(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the ``WINDOW`` words from there; ``words`` ends with as many -1."""
    rank, span = words + 1, 1
    while span < WINDOW:
        step = min(span, WINDOW - span)  # the second half may overlap the first
        after = np.append(rank[step:], np.zeros(step, rank.dtype))
        joined = rank.astype(np.int64) * (int(rank.max()) + 1) + after
        span += step
        if span >= WINDOW:
            return starts[np.argsort(joined[starts], kind="stable")]
        rank = np.unique(joined, return_inverse=True)[1]
    return starts


def _search(words: np.ndarray, suffixes: np.ndarray, items: Items, after: bool) -> np.ndarray:
    """For each window, how many suffixes come before it, or before or with it if ``after``."""
    low, high = np.zeros(len(items.windows), np.int64), np.full(len(items.windows), len(suffixes))
    open_ = np.arange(len(low)) if len(suffixes) else np.zeros(0, np.int64)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        found = words[suffixes[middle][:, None] + np.arange(WINDOW)]
        wanted = items.windows[open_]
        differs = (found != wanted) & (wanted >= 0)
        where = differs.argmax(axis=1)
        rows = np.arange(len(open_))
        up = np.where(differs[rows, where], found[rows, where] < wanted[rows, where], after)
        low[open_[up]] = middle[up] + 1
        high[open_[~up]] = middle[~up]
        open_ = open_[low[open_] < high[open_]]
    return low


def _shards(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, last row, words of each row, word numbers with -1 after each row, where rows begin there)."""
    parts, sizes, held, lo = [], [], 0, 0
    for words in cut(texts, ALPHANUMERIC, lower=True):
        hashes = words.hashes()
        number = np.searchsorted(items.vocabulary, hashes)
        known = items.vocabulary[np.minimum(number, len(items.vocabulary) - 1)] == hashes if len(items.vocabulary) else np.zeros(len(hashes), bool)
        n = np.diff(words.first)
        spaced = np.full(len(hashes) + len(n), -1, np.int32)
        spaced[np.arange(len(hashes)) + words.rows()] = np.where(known, number, -1)
        parts.append(spaced)
        sizes.append(n)
        held += len(spaced)
        if held > SHARD_WORDS or words.hi == len(texts):
            n = np.concatenate(sizes)
            yield lo, words.hi, n, np.concatenate([*parts, np.full(WINDOW, -1, np.int32)]), np.concatenate([[0], np.cumsum(n + 1)])
            parts, sizes, held, lo = [], [], 0, words.hi


def _ends_of_matches(words: np.ndarray, hit: np.ndarray, at: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last window of each longest match, for windows ``hit`` found at ``at``.

    Both are rows of item, word in the shard less word in the item, word in the
    shard, and words of the window. Each place in the shard meets each place of
    its window in the items, a bounded number at a time; only the pairs that no
    other continues are kept.
    """
    uses = np.diff(items.first)[hit]
    upto = np.cumsum(uses)
    ends: tuple[list, list] = [np.zeros((4, 0), np.int64)], [np.zeros((4, 0), np.int64)]
    lo = 0
    while lo < len(hit):
        hi = max(lo + 1, int(np.searchsorted(upto, upto[lo] - uses[lo] + PAIRS, "right")))
        use = ranges(items.first[:-1][hit[lo:hi]], uses[lo:hi])
        places, length = np.repeat(at[lo:hi], uses[lo:hi]), np.repeat(items.lengths[hit[lo:hi]], uses[lo:hi])
        for kept, ending in zip(ends, (words[places - 1] != items.before[use], words[places + length] != items.after[use])):
            own = np.flatnonzero(ending)
            kept.append(np.stack([items.item[use[own]], places[own] - items.place[use[own]], places[own], length[own]]))
        lo = hi
    heads, tails = (np.concatenate(kept, axis=1) for kept in ends)
    # Along one shift between shard and item, the matches follow each other.
    return tuple(x[:, np.lexsort((x[2], x[1], x[0]))] for x in (heads, tails))


def _matches(texts: pa.Array, items: Items) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By shard: its first row, the words of its rows, and the longest matches found.

    A match is (row, item, word in the item, word in the row, words).
    """
    shortest = int(items.lengths.min()) if len(items.lengths) else WINDOW
    for lo, _, sizes, words, begins in _shards(texts, items):
        # Only a run of benchmark words as long as the shortest window can begin a match.
        breaks = np.flatnonzero(words < 0)
        run = np.diff(np.concatenate([[-1], breaks])) - 1
        heads = breaks - run
        fits = run >= shortest
        suffixes = _suffix_array(words, ranges(heads[fits], run[fits] - shortest + 1))
        low, high = _search(words, suffixes, items, False), _search(words, suffixes, items, True)
        hit = np.repeat(np.arange(len(low)), high - low)
        at = suffixes[ranges(low, high - low)]
        heads, tails = _ends_of_matches(words, hit, at, items)
        row = np.searchsorted(begins, heads[2], "right") - 1
        found = np.stack([row, heads[0], heads[2] - heads[1], heads[2] - begins[row], tails[2] - heads[2] + tails[3]], axis=1)
        yield lo, sizes, found[np.lexsort((found[:, 1], found[:, 3], found[:, 0]))]


def _covered(starts: np.ndarray, lengths: np.ndarray) -> int:
    """Words that the ranges cover; ``starts`` rise."""
    reach = np.maximum.accumulate(np.concatenate([[0], starts + lengths]))
    return int(np.maximum(0, starts + lengths - np.maximum(starts, reach[:-1])).sum())


def find_passages(docs: DataFrame, text: str, carry: list[str], benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """The benchmark passages in every whole document.

    Returns the ``carry`` columns in the struct ``doc``, with ``n_words``,
    ``n_hit`` (words inside a match), ``items`` (ids of the items found, each
    once) and ``matches``: the longest verbatim matches, with item, word in the
    item, word in the document and number of words.

    A match is at least ``WINDOW`` consecutive words of an item, or all words
    of a shorter one; case of A-Z and anything between words are ignored.
    Items without words match nothing, and null texts have no words. Items with
    a null id count for ``n_hit`` but are not listed. With no items or no
    documents the result is as whole, with nothing found.

    The items are sent to the tasks in groups of bounded size, one pass for
    each group.
    """
    id_type = benchmark.schema[item].dataType.simpleString()
    id_type = "bigint" if id_type in ("bigint", "int", "smallint", "tinyint") else "string"
    match = f"array<struct<item:{id_type},item_word:bigint,doc_word:bigint,words:bigint>>"
    spark = docs.sparkSession
    found, several, held = None, False, None
    for items, last in _item_groups(benchmark, item, item_text):
        if held is not None:
            # Write what the group before found, so that only one group is held at a time.
            found = keep_table(found, "passages")
            held.destroy()
        sent = held = spark.sparkContext.broadcast(items)

        def run(columns: Iterator[pa.Array], sent=sent) -> Iterator[list[pa.Array]]:
            items = sent.value
            kind = pa.struct([("item", items.ids.type), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("words", pa.int64())])
            for texts in columns:
                sizes, rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 5), np.int64)]
                for lo, n, matches in _matches(texts, items):
                    sizes.append(n)
                    rows.append(matches[:, 0] + lo)
                    found.append(matches)
                sizes, rows, found = np.concatenate(sizes), np.concatenate(rows), np.concatenate(found)
                first = np.searchsorted(rows, np.arange(len(texts) + 1))
                fields = [items.ids.take(pa.array(found[:, 1])), *[pa.array(found[:, k]) for k in (2, 3, 4)]]
                matches = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind)))
                hit = np.zeros(len(texts), np.int64)
                for row in np.unique(rows):
                    own = slice(first[row], first[row + 1])
                    hit[row] = _covered(found[own, 3], found[own, 4])
                yield [pa.array(sizes), pa.array(hit), matches]

        several = several or not last
        columns = f"n_words bigint, n_hit bigint, matches {match}"
        if found is None:
            found = annotate(docs, text, [*dict.fromkeys([*carry, text])] if several else carry, columns, run)
        else:
            inner = found.withColumn("whole", F.col("doc")[text])
            found = annotate(inner, "whole", ["doc", "matches"], columns.replace("matches", "more"), run).select(
                "doc.doc", "n_words", F.concat("doc.matches", "more").alias("matches"))
    if several:
        found = found.select(F.struct(*[F.col("doc")[c].alias(c) for c in carry]).alias("doc"), "n_words",
                             _union_length(F.col("matches")).alias("n_hit"), "matches")
    items = F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"]), lambda i: i.isNotNull()))
    return found.select("doc", "n_words", "n_hit", items.alias("items"), "matches")


def _union_length(matches):
    """Words inside any of ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        (s["n"] + F.greatest(F.lit(0).cast("bigint"), m["b"] - F.greatest(m["a"], s["end"]))).alias("n"),
        F.greatest(s["end"], m["b"]).alias("end")), lambda s: s["n"])


def is_contaminated(n_hit, n_words):
    """A document is contaminated if benchmark passages are a twentieth of its words or more."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def decontaminate(docs: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str) -> DataFrame:
    """``docs`` without the contaminated ones; all columns stay as they are."""
    found = find_passages(docs, text, docs.columns, benchmark, item, item_text)
    return found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc.*")
