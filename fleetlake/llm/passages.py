"""Finding long repeated passages with sparse suffix arrays.

Only the suffixes that begin at content-chosen anchors are kept, as equal
passages have equal anchors. They are sorted by their words, so that repeats
become neighbours, and each match is extended to the right and to the left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.anchors import Segments, repeats
from fleetlake.llm.frames import quoted

#: Words of a repeated passage.
PASSAGE = 50
#: Words that choose the anchor of a passage.
ANCHOR = 10


def _aligned(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, step: int) -> np.ndarray:
    """A row of ``width`` words from each start, in direction ``step``; -1 beyond ``lengths``."""
    place = np.arange(width)
    inside = place < lengths[:, None]
    return np.where(inside, words[np.where(inside, starts[:, None] + step * place, 0)].astype(np.int64), -1)


def _sorted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by their words, and how many words each sorted row shares with the one before it."""
    # Sorting by the words as bytes: the most significant first, a shorter row before a longer one.
    order = np.argsort(np.ascontiguousarray((rows + 1).astype(">u8")).view(f"V{8 * rows.shape[1]}").ravel(), kind="stable")
    up, down = rows[order[:-1]], rows[order[1:]]
    same = (up == down) & (up >= 0)
    return order, np.concatenate([[0], np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))])


def _alike(order: np.ndarray, shared: np.ndarray, n: int) -> np.ndarray:
    """A number for each row that it has in common with those whose first ``n`` words are the same."""
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(shared < n)
    return group


def _earlier(segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The part of each segment that smaller documents hold too.

    Suffixes that share words are neighbours once sorted. For every number of
    words to the left of the anchor, those that agree so far to the left and
    for the rest of a passage to the right hold the same passage, however many
    they are. All these passages hold the anchor, so together they are one part.
    """
    own = np.argsort(segments.doc, kind="stable")  # the first of equals is in the smallest document
    doc, before = segments.doc[own], segments.anchor[own]
    place, after = segments.first[own] + before, np.diff(segments.first)[own] - before
    right = _sorted(_aligned(segments.words, place, after, PASSAGE, 1))
    left = _sorted(_aligned(segments.words, place - 1, before, PASSAGE - ANCHOR, -1))
    other = doc.copy()
    nearest, furthest = np.full(len(own), PASSAGE), np.full(len(own), -1)
    for n in range(PASSAGE - ANCHOR + 1):
        both = _alike(*right, PASSAGE - n) * (len(own) + 1) + _alike(*left, n)
        _, first, group = np.unique(both, return_index=True, return_inverse=True)
        least = doc[first][group]
        hit = least < doc
        other = np.minimum(other, least)
        nearest[hit] = np.minimum(nearest[hit], n)
        furthest[hit] = n
    hit = furthest >= 0
    return own[hit], (before - furthest)[hit], (before - nearest + PASSAGE)[hit], other[hit]


def repeated_passages(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Passages of ``PASSAGE`` or more words that an earlier document holds too.

    Returns a row for each passage: ``key``, ``start`` and ``n_words`` in words
    of the text, and ``earlier``, the smallest key (a whole number) that shares
    part of it. Documents without such a passage have no row. Matches that
    overlap are one passage. Null keys come last; rows that repeat a key are
    one document, and of equal rows one is reported.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(quoted(key)).cast("bigint"), last).alias("doc"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "other")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,other:bigint>>)")

    def joined(done, span):
        last_one = F.element_at(done, -1)
        return (F.when((F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                           F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                           F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end"),
                           F.least(F.try_element_at(done, F.lit(-1))["other"], span["other"]).alias("other")))))
                .otherwise(F.concat(done, F.array(span))))

    found = repeats(rows, PASSAGE, ANCHOR, _earlier).groupBy("doc", "mark").agg(spans.alias("spans"))
    return found.select("doc", F.inline(F.aggregate("spans", none, joined))).select(
        F.nullif("doc", last).alias(key), "start", (F.col("end") - F.col("start")).alias("n_words"), F.col("other").alias("earlier"))
