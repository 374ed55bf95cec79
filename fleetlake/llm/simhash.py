"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit for each of 64 votes of a text's word shingles, so
similar texts differ in few bits. To find all pairs within a bit distance, the
fingerprint is cut into segments: two near fingerprints agree in some segment
up to a small number of bits. Each fingerprint is therefore stored under its
segments, and looked up under every value within a small Hamming ball of each
segment; what meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.frames import annotate, keep_table, quoted
from fleetlake.llm.words import SPACED, cut, ranges

SEED = 42
#: Cells with more fingerprints are searched outwards from one fingerprint, not pair by pair.
SMALL_CELL = 64


def _votes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row's run of hashes, the bits set in over half of them."""
    ones = np.zeros((len(counts), 64), np.int64)
    rows = np.repeat(np.arange(len(counts)), counts)
    place = ranges(np.zeros(len(counts), np.int64), counts)
    for i in range(0, len(hashes), 1 << 18):
        part = rows[i:i + (1 << 18)]
        bits = np.unpackbits(hashes[i:i + (1 << 18)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Eight counters lie in a 64-bit number; each may take 255 rows before it is read out.
        heads = np.flatnonzero(place[i:i + (1 << 18)] % 255 == 0)
        heads = heads if len(heads) and heads[0] == 0 else np.concatenate([[0], heads])
        sums = np.add.reduceat(bits.view(np.uint64), heads, axis=0).view(np.uint8)
        np.add.at(ones, part[heads], sums)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text, over shingles of lower-cased words joined by one space."""
    out = [np.zeros(0, np.uint64)]
    for words in cut(texts, SPACED, lower=True):
        # The block again, with one space behind each word and no other white space.
        keep = SPACED[words.data]
        gaps = words.ends[words.ends < len(keep)]
        gaps = gaps[~keep[gaps]]
        data = words.data.copy()
        data[gaps] = 0x20
        keep[gaps] = True
        place = np.cumsum(keep)
        plain = data[keep].tobytes()
        n = np.diff(words.first)
        counts = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
        first = ranges(words.first[:-1], counts)
        last = first + np.repeat(np.minimum(n, shingle), counts) - 1
        pairs = zip((place[words.starts[first]] - 1).tolist(), place[words.ends[last] - 1].tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(plain[a:b], SEED) for a, b in pairs), np.uint64, len(first))
        out.append(_votes(hashes, counts))
    return np.concatenate(out)


def fingerprints(docs: DataFrame, text: str, carry: list[str], shingle: int) -> DataFrame:
    """``docs`` with the SimHash ``fingerprint`` (64 bits as a long) of every whole text.

    The columns named in ``carry`` are in the struct ``doc``. A text of fewer
    words than a shingle has its whole word sequence as its only shingle; an
    empty or null text has the fingerprint 0.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in texts:
            yield [pa.array(text_fingerprints(column, shingle).view(np.int64))]

    return annotate(docs, text, carry, "fingerprint bigint", run)


def _probes(fingerprint: Column, max_bits: int, segments: int) -> Column:
    """The cells to file a fingerprint under (``home``) and to look it up in.

    The radii of the segments plus one each add up to ``max_bits`` + 1, so a
    pair within ``max_bits`` is within the radius in one segment at least.
    """
    share, more = divmod(max_bits + 1, segments)
    edges = [64 * k // segments for k in range(segments + 1)]
    cells = []
    for k in range(segments):
        low, width, radius = edges[k], edges[k + 1] - edges[k], share - 1 + (k < more)
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        balls = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
        cells += [F.struct(F.lit(k).alias("segment"), segment.bitwiseXOR(F.lit(flip)).alias("value"), F.lit(flip == 0).alias("home"))
                  for flip in balls]
    return F.array(*cells)


def _spread(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what chains of near points connect, one for each point reached."""
    left = np.unique(points)
    while len(left):
        seed, left = left[0], left[1:]
        front = [seed]
        while front and len(left):
            near = np.bitwise_count(left ^ front.pop()) <= max_bits
            found = left[near]
            if len(found):
                yield np.full(len(found), seed), found
                front.extend(found)
                left = left[~near]


def _cell_links(cell: np.ndarray, points: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    heads = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    sizes = np.diff(np.append(heads, len(cell)))
    of = np.repeat(np.arange(len(heads)), sizes)
    filed = np.flatnonzero(home & (sizes[of] > 1) & (sizes[of] <= SMALL_CELL))
    mates = ranges(heads[of[filed]], sizes[of[filed]])
    a, b = np.repeat(points[filed], sizes[of[filed]]), points[mates]
    near = (a != b) & (np.bitwise_count(a ^ b) <= max_bits)
    found = [(a[near], b[near])]
    for k in np.flatnonzero(sizes > SMALL_CELL):
        found += _spread(points[heads[k]:heads[k] + sizes[k]], max_bits)
    return found


def near_links(points: DataFrame, max_bits: int, segments: int = 3) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values within ``max_bits`` of each other.

    ``points`` holds each fingerprint once. Every pair within the distance is
    connected by the links, directly or over others; in crowded cells the links
    form stars, so their number stays in proportion to the fingerprints. More
    rows per cell call for fewer, longer ``segments``.
    """
    probes = (points.select("fingerprint", F.inline(_probes(F.col("fingerprint"), max_bits, segments)))
              .repartition("segment", "value").sortWithinPartitions("segment", "value")
              .select((F.col("value") * segments + F.col("segment")).alias("cell"), "fingerprint", "home"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # of the cell that the last batch ended in

        def links(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if parts:
                rows = pa.Table.from_batches(parts)
                found = _cell_links(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64),
                                    rows["home"].to_numpy(), max_bits)
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column(0).to_numpy()
            start = int(np.flatnonzero(cells == cells[-1])[0])
            if start or held and held[-1].column(0)[-1].as_py() != cells[-1]:
                yield from links([*held, batch.slice(0, start)] if start else held)
                held = []
            held.append(batch.slice(start))
        yield from links(held)

    return probes.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: list[str], text: str, shingle: int, max_bits: int) -> DataFrame:
    """The near-duplicate group of every document.

    Returns the ``key`` columns in the struct ``doc``, the ``fingerprint`` and
    ``first``, the smallest key (as a struct) that links of at most
    ``max_bits`` differing bits reach. Equal fingerprints are one point of the
    search, so exact copies cost nothing there. Repeated and null keys are
    kept, a row for each input row; an empty table gives no rows.
    """
    found = keep_table(fingerprints(docs, text, key, shingle), "simhash")
    points = keep_table(found.groupBy("fingerprint").agg(F.min("doc").alias("first")), "simhash-points")
    groups = components(near_links(points.select("fingerprint"), max_bits))
    rooted = points.join(groups, points["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return found.join(rooted.select("fingerprint", "root").join(firsts, "root").drop("root"), "fingerprint").select("doc", "fingerprint", "first")


def drop_near_duplicates(docs: DataFrame, key: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``key``.

    Rows that repeat key and text count as one document. All columns stay as they are.
    """
    mark = [F.xxhash64(quoted(key), quoted(text)), F.hash(quoted(text), quoted(key))]
    rows = docs.select(F.struct("*").alias("row"), F.col(quoted(key)).alias("key"), F.col(quoted(text)).alias("text"),
                       mark[0].alias("mark"), mark[1].alias("check"))
    groups = near_duplicates(rows, ["key", "mark", "check"], "text", shingle, max_bits)
    kept = groups.select("first.mark", "first.check").distinct()
    return rows.select("row", "mark", "check").join(kept, ["mark", "check"], "left_semi").dropDuplicates(["mark", "check"]).select("row.*")
