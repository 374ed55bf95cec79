"""Finding toxic passages by maximum-scoring segments of token log-odds.

Labelled documents give each word its log-odds of standing in a toxic text. A
word seldom seen leans on its stem and that on a shorter stem, each as the
Dirichlet prior of the next. In a clean text the scores fall on average, so a
passage whose scores add up high is rare there; extreme-value statistics say
how rare, given the length of the text. All such passages are found in linear
time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import annotate
from fleetlake.llm.words import ALPHANUMERIC, Words, cut, hash_ranges

#: Stems are the first so many bytes of a word; the last level is the whole word.
STEMS = (4, 5, 6)
#: Each level counts in so many buckets, which bounds the size of the model.
BUCKETS = 1 << 19
#: Occurrences that the prior of a word or stem is worth.
PRIOR = 4.0
#: Score that every word costs, so that passages end where toxic words do.
DRIFT = 0.1
#: A passage counts if fewer than so many as good are expected in a clean text of its length.
EXPECTED = 0.05


@dataclass
class Model:
    """Word counts by bucket, the share of toxic words, and the calibration."""

    toxic: np.ndarray
    total: np.ndarray
    share: float
    slope: float = 1.0
    shift: float = 0.0


def _buckets(words: Words) -> np.ndarray:
    """The bucket of each stem and of the word itself, a row for each level."""
    levels = []
    for k, stem in enumerate((*STEMS, None)):
        ends = words.ends if stem is None else np.minimum(words.ends, words.starts + stem)
        levels.append((hash_ranges(words.data, words.starts, ends) >> np.uint64(64 - 19)).astype(np.int64) + k * BUCKETS)
    return np.stack(levels)


def word_scores(model: Model, words: Words) -> np.ndarray:
    """The log-odds of each word, against those of all words."""
    chance = model.share
    for level in _buckets(words):
        chance = (model.toxic[level].astype(np.float64) + PRIOR * chance) / (model.total[level] + PRIOR)
    base = np.log(model.share / (1 - model.share))
    return np.log(chance / (1 - chance)) - base - DRIFT


def best_sums(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row's run of scores, the largest sum of a segment; 0 if none is positive."""
    best = np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        # Rows are set so far apart that a later row's sums lie below all earlier ones.
        apart = 2 * np.abs(scores).sum() + 1
        sums = np.cumsum(scores) - rows * apart
        lowest = np.minimum.accumulate(sums - scores)
        best[filled] = np.maximum(0, np.maximum.reduceat(sums - lowest, first[:-1][filled]))
    return best


def segments(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of at least ``least``, in one pass.

    They are disjoint; each is the best within itself and cannot be made better
    by making it longer.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum with it, last one with a smaller sum before
    total = 0.0
    for k, score in enumerate(scores.tolist()):
        before, total = total, total + score
        if score <= 0:
            continue
        start, end, low, high = k, k + 1, before, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, low, high, j))
    return [(a, b, high - low) for a, b, low, high, _ in found if high - low >= least]


def _threshold(n: np.ndarray) -> np.ndarray:
    """The score that, in a clean text of ``n`` words, ``EXPECTED`` segments reach.

    Scores are log-odds, so segments of score s are expected n * exp(-s) times.
    """
    return np.log((n + 1) / EXPECTED)


def _evidence(model: Model, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """For each text, the log of how unlikely its passages are in a clean text, and the passages."""
    evidence, passages = [np.zeros(0)], []
    for words in cut(texts, ALPHANUMERIC, lower=True):
        scores = word_scores(model, words)
        n = np.diff(words.first)
        own, best, least = np.zeros(len(n)), best_sums(scores, words.first), _threshold(n)
        spans: list[list[tuple[int, int, float]]] = [[] for _ in n]
        for row in np.flatnonzero(best >= least):
            spans[row] = segments(scores[words.first[row]:words.first[row + 1]], least[row])
            own[row] = sum(s for _, _, s in spans[row]) - (len(spans[row]) - 1) * least[row] - np.log(n[row] + 1)
        weak = best < least
        own[weak] = best[weak] - np.log(n[weak] + 1)
        evidence.append(own)
        passages += spans
    return np.concatenate(evidence), passages


def _count(labelled: DataFrame) -> Model:
    """Words by bucket and label, over every whole labelled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (len(STEMS) + 1) * BUCKETS), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            for words in cut(batch.column(0), ALPHANUMERIC, lower=True):
                marked = toxic[words.lo:words.hi][words.rows()]
                levels = _buckets(words)
                for label in (0, 1):
                    counts[label] += np.bincount(levels[:, marked == label].ravel(), minlength=counts.shape[1])
        bucket = np.flatnonzero(counts.any(axis=0))
        for i in range(0, len(bucket), 1 << 16):
            part = bucket[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], names=["bucket", "clean", "toxic"])

    parts = labelled.select("text", "toxic").mapInArrow(run, "bucket bigint, clean bigint, toxic bigint")
    rows = parts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    toxic, total = (np.zeros((len(STEMS) + 1) * BUCKETS, np.float32) for _ in range(2))
    bucket = rows["bucket"].to_numpy()
    toxic[bucket] = rows["toxic"].to_numpy()
    total[bucket] = toxic[bucket] + rows["clean"].to_numpy()
    words = total[:BUCKETS].sum()  # every word counts once in each level
    return Model(toxic, total, float(np.clip(toxic[:BUCKETS].sum() / max(words, 1), 1e-6, 1 - 1e-6)))


def _calibrate(model: Model, labelled: DataFrame) -> Model:
    """Fit the chance of the toxic label to the evidence, over labelled texts that were not counted."""
    sent = labelled.sparkSession.sparkContext.broadcast(model)

    def run(texts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in texts:
            yield [pa.array(_evidence(sent.value, column)[0])]

    found = annotate(labelled, "text", ["toxic"], "evidence double", run)
    step = F.floor(F.greatest(F.lit(-20.0), F.least(F.lit(60.0), "evidence")) * 4)
    bins = found.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.sum(F.col("doc.toxic")).alias("toxic")).collect()
    x = np.array([b.step / 4 + 0.125 for b in bins])
    toxic = np.array([b.toxic for b in bins], float)
    clean = np.array([b.n for b in bins], float) - toxic
    slope, shift = 1.0, 0.0
    # Newton steps of a logistic fit; one made-up document of each label at 0 evidence keeps it finite.
    x, toxic, clean = np.append(x, 0.0), np.append(toxic, 1.0), np.append(clean, 1.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        error, weight = toxic - (toxic + clean) * p, (toxic + clean) * p * (1 - p) + 1e-9
        matrix = np.array([[(weight * x * x).sum() + 1e-3, (weight * x).sum()], [(weight * x).sum(), weight.sum() + 1e-3]])
        change = np.clip(np.linalg.solve(matrix, [(error * x).sum() - 1e-3 * slope, error.sum()]), -1, 1)
        slope, shift = slope + change[0], shift + change[1]
    return Model(model.toxic, model.total, model.share, float(max(slope, 1e-3)), float(shift))


def learn(docs: DataFrame, key: str, text: str, labels: DataFrame, label: str, max_labels: int = 200_000) -> Model:
    """Learn from the documents that ``labels`` (``key``, ``label`` 0 or 1) marks.

    At most ``max_labels`` labels are used, chosen by a hash of the key; so
    many are few enough to be sent to every task, and the documents need not be
    moved. Three quarters count words; the rest calibrates the score. Null keys
    and labels are left out, and a key with several labels has the highest.
    Without labels every text gets the same low score.
    """
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("key IS NOT NULL AND toxic IN (0, 1)")
              .groupBy("key").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("key"), "key").limit(max_labels))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = rows.join(F.broadcast(chosen), "key").withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(4)))
    return _calibrate(_count(marked.where("part < 3")), marked.where("part = 3"))


def score(docs: DataFrame, text: str, carry: list[str], model: Model) -> DataFrame:
    """Every document's ``score`` from 0 to 1 and its toxic ``passages``.

    The ``carry`` columns are in the struct ``doc``. A passage has its first
    word, the word after its last, and its log-odds. Empty and null texts get
    the score of a text without evidence.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(texts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        model = sent.value
        for column in texts:
            evidence, passages = _evidence(model, column)
            chance = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.shift, -30, 30)))
            yield [pa.array(chance), pa.array([[{"start": a, "end": b, "score": s} for a, b, s in x] for x in passages], kind)]

    return annotate(docs, text, carry, "score double, passages array<struct<start:bigint,end:bigint,score:double>>", run)
