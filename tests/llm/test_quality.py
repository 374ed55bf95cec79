"""Quality rules against plain counting and held-out labels, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetlake.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The columns besides id and text have names that the operator uses itself.
SCHEMA = "doc_id bigint, text string, score string, bucket int"


def _texts() -> list[tuple[int, str | None]]:
    """Prose; every fourth text is junk of the same words with symbols."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    texts = []
    for i in range(600):
        said = rng.choices(words, k=rng.randint(60, 200))
        texts.append(" ".join(f"{w}{rng.choice('#$%|')}" for w in said) if i % 4 == 0 else rng.choice(" \n").join(said))
    return list(enumerate(texts))


def _flaws(text: str) -> tuple:
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def rows():
    odd = ["", None, " \t\n", "one", "one two", "a b c a b c", "x " * 3_000, "l 1\nl 1\n\n \nl 1", "a\x0bb\x0cc\r\nd", "w" * 100_000, "a b c d a b c e b c d " * 2_000]
    return _texts() + [(1_000 + i, t) for i, t in enumerate(odd)] + [(3, _texts()[3][1]), (None, "no id " * 5)]


def test_flaws_equal_plain_counting(spark, rows):
    texts = {i: t for i, t in rows if t is not None}
    found = quality.count_flaws(spark.createDataFrame(list(texts.items()), "doc bigint, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _flaws(texts[r.doc])


def test_junk_without_a_label_is_rejected(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    judged = {}
    for parts in (2, 5):
        found = quality.judge_texts(docs.repartition(parts), "doc_id", "text", labels, "quality").collect()
        assert len(found) == len(rows)
        assert judged in ({}, {r.doc: tuple(r) for r in found})  # the same however the rows are split
        judged = {r.doc: tuple(r) for r in found}
    unseen = {r.doc: r.kept for r in found if r.doc is not None and 300 <= r.doc < 600}
    assert not any(kept for doc, kept in unseen.items() if doc % 4 == 0)
    clean = [kept for doc, kept in unseen.items() if doc % 4]
    assert sum(clean) >= 0.95 * len(clean)
    assert not any(r.kept for r in found if r.base_failed)


def test_without_labels_only_flaws_decide(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert all(r.kept != r.base_failed and r.score is None for r in quality.judge_texts(docs, "doc_id", "text", none, "quality").collect())
    assert quality.judge_texts(docs.limit(0), "doc_id", "text", none, "quality").count() == 0
