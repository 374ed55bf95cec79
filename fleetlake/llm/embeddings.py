"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own; a pair of codes names a cell
of their product grid. A vector is filed in the cell nearest to it and looked
up in the next nearest ones, in the order of distance. How many cells to visit
is measured: some vectors are compared with all others, and the visits go on
until the cells hold the wanted share of what that finds. Where hardly any has a
neighbour, made-up neighbours at the least cosine stand in. Every candidate is
verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.frames import keep_table

#: Distinct vectors that the codebooks are fitted to, at most; all vectors are indexed.
SAMPLE = 20_000
#: Vectors compared with all others to measure the recall.
TRIALS = 1000
#: Trial vectors that must have neighbours for these to tell the recall.
LEAST_TRIALS = 30
#: Made-up neighbours of each trial vector where fewer have any.
MADE_UP = 10
#: Share of the true neighbours that the visited cells must hold.
RECALL = 0.9999
#: Vectors wanted in a cell; the codebooks grow with the table.
CELL = 32
#: Vectors filed in one part of a cell; a fuller cell is split, and looked up in all its parts.
PART = 4096


@dataclass
class Grid:
    """The codebooks of both halves and the number of cells to visit."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to its codes."""
        half = vectors.shape[1] // 2
        return [(part ** 2).sum(1)[:, None] - 2 * part @ book.T + (book ** 2).sum(1)
                for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books)]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The ``visits`` cells nearest to each vector, nearest first.

        The halves' codes are sorted by distance. Before the pair of the i-th
        and the j-th code come at least (i + 1) * (j + 1) - 1 others, so only
        pairs in that staircase can be among the first.
        """
        first, second = self.distances(vectors)
        one, two = np.argsort(first, axis=1, kind="stable"), np.argsort(second, axis=1, kind="stable")
        i, j = np.array([(i, j) for i in range(min(self.visits, first.shape[1]))
                         for j in range(min(self.visits // (i + 1), second.shape[1]))]).T
        rows = np.arange(len(vectors))[:, None]
        sums = first[rows, one[:, i]] + second[rows, two[:, j]]
        order = np.argsort(sums, axis=1, kind="stable")[:, :self.visits]
        return (one[rows, i[order]] * second.shape[1] + two[rows, j[order]]).astype(np.int64)

    def visits_to(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many cells each vector visits until it comes to that of the other in its row."""
        first, second = self.distances(vectors)
        a, b = (d.argmin(axis=1) for d in self.distances(others))
        return np.array([np.searchsorted(np.sort(y), x[i] + y[j] - x).sum() + 1 for x, y, i, j in zip(first, second, a, b)])


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, scaled to length one in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """``size`` codes by k-means."""
    rng = np.random.default_rng(7)
    codes = points[rng.choice(len(points), size, replace=False)]
    for _ in range(8):
        near = ((codes ** 2).sum(1) - 2 * points @ codes.T).argmin(1)
        sums = np.zeros_like(codes)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=size)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


def _made_up_visits(grid: Grid, vectors: np.ndarray, least: float) -> int:
    """The cells to visit so that they hold ``RECALL`` of neighbours made up in random directions, at the cosine ``least``."""
    rng = np.random.default_rng(7)
    visits = []
    for _ in range(MADE_UP):
        away = rng.normal(size=vectors.shape)
        away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        near = least * vectors + np.sqrt(1 - least ** 2) * away
        # Two vectors meet when either visits the other's cell.
        visits.append(np.minimum(grid.visits_to(vectors, near), grid.visits_to(near, vectors)))
    return int(np.quantile(np.concatenate(visits), RECALL, method="higher"))


def _measured_visits(points: DataFrame, grid: Grid, trials: pa.Table, least: float) -> int:
    """The cells to visit so that they hold ``RECALL`` of all neighbours of the trial vectors."""
    queries, labels, nodes = _unit(trials["vector"].combine_chunks()), trials["label"].to_numpy(), trials["node"].to_numpy()
    first, second = grid.distances(queries)
    ordered = np.sort(second, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks: dict[tuple[int, int], int] = {}
        found: dict[tuple[int, int], int] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _unit(batch.column(2))
            near = (queries @ vectors.T >= least) & (labels[:, None] == batch.column(1).to_numpy()) & (nodes[:, None] != batch.column(0).to_numpy())
            query, row = np.nonzero(near)
            cells = Grid(grid.books).nearest(vectors)[:, 0]
            for q, cell in zip(query.tolist(), cells[row].tolist()):
                if (q, cell) not in ranks:
                    a, b = divmod(cell, second.shape[1])
                    ranks[q, cell] = int(np.searchsorted(ordered[q], first[q, a] + second[q, b] - first[q]).sum()) + 1
                found[q, ranks[q, cell]] = found.get((q, ranks[q, cell]), 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ([q for q, _ in found], [rank for _, rank in found], list(found.values()))],
                                         names=["query", "rank", "n"])

    counts = points.select("node", "label", "vector").mapInArrow(run, "query bigint, rank bigint, n bigint").groupBy("rank").agg(
        F.sum("n").alias("n"), F.collect_set("query").alias("queries")).orderBy("rank").collect()
    visits = 1
    if counts:
        reached = np.cumsum([c.n for c in counts])
        visits = counts[int(np.searchsorted(reached, RECALL * reached[-1]))].rank
    if len({q for c in counts for q in c.queries}) < LEAST_TRIALS:
        visits = max(visits, _made_up_visits(grid, queries, least))
    return visits


def build_grid(points: DataFrame, least: float) -> Grid:
    """Codebooks fitted to a bounded sample of ``points``, and the visits that reach the recall."""
    size = points.count()
    sample = points.select("node", "label", "vector").orderBy("node").limit(SAMPLE).toArrow()  # nodes are hashes, so this is a random choice
    vectors = _unit(sample["vector"].combine_chunks())
    codes = int(np.clip(np.sqrt(size / CELL), 1, max(1, len(vectors) // 8)))
    half = vectors.shape[1] // 2
    grid = Grid((_codebook(vectors[:, :half], codes), _codebook(vectors[:, half:], codes)))
    return Grid(grid.books, min(_measured_visits(points, grid, sample.slice(0, TRIALS), least), codes * codes))


def _stars(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a match table, the smallest column that chains of matches reach."""
    columns = np.arange(near.shape[1])
    none = near.shape[1]
    while True:
        rows = np.where(near, columns, none).min(axis=1)
        lower = np.minimum(columns, np.where(near, rows[:, None], none).min(axis=0))
        if (lower == columns).all():
            return rows, columns
        columns = lower


def cell_matches(points: DataFrame, grid: Grid, least: float) -> DataFrame:
    """What meets in the visited cells: rows (node, near, n).

    ``n`` adds to the links that ``node`` has, copies counted; where ``near``
    is given, both belong to one component. Rows stay in proportion to the
    visits, however many pairs match.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = grid.nearest(_unit(batch.column(3)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=["node", "label", "copies", "vector", "cells"])

    kind = points.schema["vector"].dataType.simpleString()
    placed = keep_table(points.select("node", "label", "copies", "vector").mapInArrow(
        place, f"node bigint, label bigint, copies bigint, vector {kind}, cells array<bigint>"), "embedding-cells")
    home = F.col("cells")[0]
    full = placed.groupBy("label", home.alias("cell")).count().where(F.col("count") > PART).select("label", "cell", F.ceil(F.col("count") / PART).alias("parts"))
    filed = placed.select("label", home.alias("cell"), F.lit(True).alias("filed"), "node", "copies", "vector", "cells")
    asked = placed.select("label", F.explode("cells").alias("cell"), F.lit(False).alias("filed"), "node", "copies", "vector", F.array(home).alias("cells"))
    parts = F.coalesce("parts", F.lit(1))
    rows = (filed.union(asked).join(full, ["label", "cell"], "left")
            .withColumn("part", F.explode(F.when(F.col("filed"), F.array(F.pmod(F.xxhash64("node"), parts))).otherwise(F.sequence(F.lit(0).cast("bigint"), parts - 1))))
            .repartition("label", "cell", "part").sortWithinPartitions("label", "cell", "part", F.desc("filed"))
            .select("label", "cell", "part", "filed", "node", "copies", "vector", "cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, table = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            filed = batch.column(3).to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(keys, axis=0) != 0).any(axis=1) | np.diff(filed)])) if len(keys) else []
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for start, end in zip(heads, [*heads[1:], len(keys)]):
                piece = batch.slice(start, end - start)
                if place is None or (keys[start] != place).any():
                    place, held, table = keys[start], [], None
                if filed[start]:
                    held.append(piece)
                    continue
                if table is None and held:
                    whole = pa.Table.from_batches(held).combine_chunks()
                    table = (whole["node"].to_numpy(), whole["copies"].to_numpy(), _unit(whole["vector"].combine_chunks()),
                             whole["cells"].combine_chunks().flatten().to_numpy().reshape(len(whole), -1))
                if table:
                    out += _matches(table, piece, least)
            if out:
                node, near, n = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(near, mask=near == node), pa.array(n)], names=["node", "near", "n"])

    return rows.mapInArrow(run, "node bigint, near bigint, n bigint")


def _matches(table: tuple, asked: pa.RecordBatch, least: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between the vectors filed in a cell and those looked up there, as (node, near, n); near is node where none is meant."""
    nodes, copies, vectors, visits = table
    out = []
    for i in range(0, asked.num_rows, 512):
        part = asked.slice(i, 512)
        own, own_copies = part.column(4).to_numpy(), part.column(5).to_numpy()
        near = (_unit(part.column(6)) @ vectors.T >= least) & (own[:, None] != nodes)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        near = near[np.ix_(rows, columns)]
        out.append((own[rows], own[rows], near @ copies[columns]))
        # A filed vector that does not itself visit the other's cell learns of the link here.
        homes = part.column(7).flatten().to_numpy()[rows]
        alone = near & ~np.stack([np.isin(homes, visits[c]) for c in columns], axis=1)
        out.append((nodes[columns], nodes[columns], own_copies[rows] @ alone))
        to_row, to_column = _stars(near)
        out.append((own[rows], nodes[columns][to_row], np.zeros(len(rows), np.int64)))
        out.append((nodes[columns], nodes[columns][to_column], np.zeros(len(columns), np.int64)))
    return out


def near_duplicate_vectors(rows: DataFrame, key: str, vector: str, label: str, least: float = 0.93) -> DataFrame:
    """The vectors of equal label whose cosine is ``least`` or more.

    Returns ``key``, ``n_links`` (other vectors linked directly) and
    ``component`` (the smallest key that links reach), a row for each input
    row. Vectors that are null, zero, or hold null or non-finite components link
    with nothing, nor do those without a label. Only vectors of one length are
    compared; each length is searched by itself.
    Equal vectors are one point of the search. Rows that repeat a key are
    vectors of their own.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    given = rows.select(F.col(key).alias("key"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"))
    sized = given.withColumn("norm", norm)
    usable = sized.where("label IS NOT NULL AND norm > 0 AND norm < double('infinity')")
    lengths = [r.n for r in usable.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect()]
    if not lengths:
        return given.select(F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component"))
    known = sized.withColumn("node", F.when(F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf")),
                                            F.xxhash64("label", "vector"))).select("key", "label", "vector", "node")
    points = keep_table(known.where("node IS NOT NULL").groupBy("node").agg(
        F.min("key").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "embedding-points")
    parts = [points.where(F.size("vector") == n) for n in lengths]
    found = keep_table(reduce(DataFrame.unionByName, [cell_matches(part, build_grid(part, least), least) for part in parts]), "embedding-matches")
    groups = components(found.where("near IS NOT NULL").select("node", "near"))
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    rooted = (points.select("node", "first", "copies").join(links, "node", "left").join(groups, "node", "left")
              .select("node", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return known.select("key", "node").join(rooted.join(firsts, "root").select("node", "n_links", "component"), "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "key").alias("component"))
