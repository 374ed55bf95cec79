"""Source comparison against plain Python, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})
#: The last two columns have names that the operator uses itself.
SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n bigint"


def _expected(rows, least_docs: int, top: int) -> list[tuple]:
    used, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang].add(source)
        used[lang, source].update(terms)
        held[lang].update(set(terms))
    found = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        whole = sum((used[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (counts[t] + 2) // total for t in kept]

        share = {s: shares(used[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(o, sum((p - q) ** 2 // (p + q) for p, q in zip(share[s], share[o]))) for o in sources - {s}],
                     "term": [(t, (p - q) ** 2 // (p + q)) for t, p, q in zip(kept, share[s], shares(whole)) if used[lang, s][t] and p > q]}
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items) if part == "pair" or i < top]
    return sorted(found)


def _rows() -> list[tuple]:
    rng = random.Random(5)
    letters = "abcdeéüß語ABC"
    words = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 4, 7, 8, 9, 15, 16, 17, 18, 40]))) for _ in range(90)]
    rows = [(i, rng.choice(" ,.\n\x00@9").join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "fr", None]), rng.choice("abcd"), "x", 1)
            for i in range(300)]
    return rows + [rows[4], rows[4], (None, None, None, None, None, None), (900, "", "en", "no terms", None, 0), (901, "Only one", "xx", "a", None, 0),
                   (902, None, "xx", "b", None, 0), (903, "long " * 50_000 + "x" * 70_000, "fr", "a", None, 0)]


@pytest.mark.parametrize("held", [divergence.HELD_TERMS, 8])
def test_equals_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = divergence.audit_sources(docs, "text", "lang", "source", least_docs=5, top=4)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5, 4)


def test_shares_of_a_huge_corpus_stay_exact(spark):
    n, total = 3 * 10**15 + 1, 7 * 10**17 + 3
    row = spark.range(1).select(divergence._share(divergence.F.lit(n), divergence.F.lit(total)).alias("share")).first()
    assert row.share == 1 + 10**9 * (n + 2) // total


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA), "text", "lang", "source").count() == 0


def test_packed_terms_round_trip():
    terms = ["a", "éé", "abcdefgh", "abcdefghi", "ß" * 8]
    data = np.frombuffer("".join(terms).encode(), np.uint8)
    lengths = np.array([len(t.encode()) for t in terms])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    packed = [divergence.pack(data, starts + 8 * k, lengths - 8 * k) for k in range(2)]
    assert divergence.unpack(packed).to_pylist() == terms
    order = divergence.radix_order(packed)
    assert [terms[i] for i in order] == sorted(terms, key=str.encode)
