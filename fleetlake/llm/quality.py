"""Keeping texts that read like trusted ones.

Words and pairs of neighbouring words are hashed to buckets and counted twice:
over the whole corpus, and over the documents that labels call good. The
logarithm of the ratio of the two shares says how typical a bucket is of
trusted text. A document's score is its mean over all its words and pairs. It
has to reach what nearly all trusted documents reach that were not counted.

Texts that are too short or repeat themselves fail beforehand. Everything here
is made of built-in column functions, and sums are whole numbers, so a document
gets the same verdict however the rows are split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import keep_table, quoted

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Words that a text needs at least.
LEAST_WORDS = 50
#: Percentage of words in repeated stretches of three that a text may have.
MOST_REPEATED = 50

#: Words and pairs for each bucket, on average: few enough to tell texts apart, enough for steady shares.
BUCKET_GRAMS = 200
#: Buckets at most, as every task sends its counts of all buckets and gets the table of ratios, and at least.
MOST_BUCKETS, LEAST_BUCKETS = 1 << 19, 1 << 10
#: Ratios are kept in this many steps for each unit of the natural logarithm.
STEPS = 1 << 16
#: Share of the trusted documents that may fall below the threshold.
LOST = 0.002


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def _pairs(left: Column, right: Column) -> Column:
    """A hash of each element with the element of ``right`` one place further on."""
    n = F.greatest(F.least(F.size(left), F.size(right) - 1), F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 2, n), lambda a, b: F.xxhash64(a, b))


def count_flaws(rows: DataFrame) -> DataFrame:
    """``rows`` with counts of their column ``text``, which is dropped.

    ``n_words`` and their ``word_chars``, ``n_symbols``, lines with a word that
    repeat an earlier one (``n_dup_lines``), and ``n_repeat_words``, the words in
    stretches of three that the text holds twice or more.
    """
    kept = [F.col(quoted(c)) for c in rows.columns if c != "text"]
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = ["word_chars", "n_symbols", "n_words", "n_dup_lines"]
    # Each step is a projection of its own, so that nothing is worked out twice.
    found = rows.select(*kept, "text", _words(text).alias("words"), lines.alias("lines")).select(
        *kept, F.length(F.array_join("words", "")).alias("word_chars"), F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("n_symbols"), F.size("words").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), "words", _pairs(F.col("words"), F.col("words")).alias("pairs"))
    found = found.select(*kept, *counts, _pairs(F.col("pairs"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))).alias("triples"))
    placed = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found = found.select(*kept, *counts, F.when(F.size(F.array_distinct("triples")) < F.size("triples"), placed).alias("placed"))
    # Equal stretches are neighbours now.
    twice = F.filter("placed", lambda x, i: (x["hash"] == F.get("placed", i - 1)["hash"]) | (x["hash"] == F.get("placed", i + 1)["hash"]))
    found = found.select(*kept, *counts, F.sort_array(F.transform(twice, lambda x: x["at"])).alias("at"))
    covered = F.zip_with("at", F.slice("at", 2, F.greatest(F.size("at") - 1, F.lit(0))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda n, x: n + x), F.lit(0))
    return found.select(*kept, *[F.col(c).cast("bigint").alias(c) for c in counts], repeated.cast("bigint").alias("n_repeat_words"))


def is_flawed(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short, or mostly repeats itself."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)


def _buckets(rows: DataFrame, number: int, *keep: str) -> DataFrame:
    """A row for each word with the buckets of the ``word`` and of the ``pair`` it forms with the next; the last one's next is empty."""
    words = rows.select(*keep, _words(F.col("text")).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("next"))
    hashes = [F.xxhash64("pair.word"), F.xxhash64("pair.word", F.coalesce("pair.next", F.lit("")))]
    return words.select(*keep, F.explode(pairs).alias("pair")).select(
        *keep, *[h.bitwiseAND(F.lit(number - 1)).alias(name) for h, name in zip(hashes, ("word", "pair"))])


def _ratios(rows: DataFrame, trusted: DataFrame) -> DataFrame | None:
    """How typical each bucket is of trusted text: at most ``MOST_BUCKETS`` rows. None without trusted text."""
    marked = rows.join(F.broadcast(trusted), "doc", "left").select("text", F.coalesce("trusted", F.lit(0)).alias("trusted"))
    counts = keep_table(_buckets(marked, MOST_BUCKETS, "trusted").select(F.explode(F.array("word", "pair")).alias("bucket"), "trusted").groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("good")), "gram-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    if not total.good:
        return None
    number = min(MOST_BUCKETS, max(LEAST_BUCKETS, 1 << math.ceil(math.log2(total.n / BUCKET_GRAMS))))
    folded = counts.groupBy(F.expr(f"bucket & {number - 1}L").alias("bucket")).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    share = F.col("n") / total.n
    # As if trusted text also held one word or pair for each bucket, spread like the corpus.
    good = (F.col("good") + number * share) / (total.good + number)
    return folded.select("bucket", F.round(F.log(good / share) * STEPS).cast("bigint").alias("ratio"), F.lit(number).alias("number"))


def judge_texts(docs: DataFrame, key: str, text: str, labels: DataFrame, label: str, max_trusted: int = 200_000) -> DataFrame:
    """The flaws of every text, how much it reads like trusted text, and whether to keep it.

    ``labels`` gives some documents (``key``) a ``label``; 1 makes them trusted.
    A quarter of those, chosen by a hash of the key, sets the threshold. Of the
    others at most ``max_trusted`` are counted: so few keys can be sent to every
    task, and the texts need not be moved. Returns ``doc`` (the key), the counts of
    :func:`count_flaws`, ``base_failed``, ``score`` and ``kept``.

    Null texts are empty. Texts without words fail and have no score. Without
    trusted documents only the flaws decide. Repeated and null keys are kept, a
    row for each input row.
    """
    rows = docs.select(F.col(quoted(key)).alias("doc"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    marked = labels.where(F.col(quoted(label)) == 1).select(F.col(quoted(key)).alias("doc")).where("doc IS NOT NULL").distinct().withColumn(
        "held_back", F.pmod(F.xxhash64("doc", F.lit("threshold")), F.lit(4)) == 0)
    judged = count_flaws(rows.withColumn("mark", F.xxhash64("doc", "text"))).withColumn("base_failed", is_flawed(F.col("n_words"), F.col("n_repeat_words")))
    counted = marked.where("NOT held_back").orderBy(F.xxhash64("doc"), "doc").limit(max_trusted)
    ratios = _ratios(rows, counted.select("doc", F.lit(1).alias("trusted")))
    if ratios is None:
        return judged.drop("mark").withColumns({"score": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    ratios = keep_table(ratios, "gram-ratios")
    number = ratios.first().number
    grams = _buckets(rows.withColumn("mark", F.xxhash64("doc", "text")), number, "doc", "mark")
    for kind in ("word", "pair"):
        grams = grams.join(F.broadcast(ratios.select(F.col("bucket").alias(kind), F.col("ratio").alias(f"{kind}_ratio"))), kind)
    # Equal rows have one mark; their sums and counts grow alike.
    scores = keep_table(grams.groupBy("doc", "mark").agg((F.sum(F.col("word_ratio") + F.col("pair_ratio")) / (2 * F.count("*")) / STEPS).alias("score")), "text-scores")
    # Rounded, the scores have a bounded number of values, however many documents there are.
    least = scores.join(marked.where("held_back"), "doc").agg(F.percentile(F.round("score", 3), F.lit(LOST)).alias("least")).first().least
    passed = F.lit(True) if least is None else F.coalesce(F.col("score") >= least, F.lit(False))
    return judged.join(scores.drop("doc"), "mark", "left").drop("mark").withColumn("kept", ~F.col("base_failed") & passed)
