"""The digest columns of corpus jobs against plain Python, on the small odd tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from fleetlake.llm import queries
from fleetlake.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root() -> str:
    return str(data_dir() / "odd")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_kept_words(spark, root):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    texts = {r.doc_id: word.findall(r.text or "") for r in read_table(spark, root, "documents").collect()}
    seen, expected = {}, {}
    for doc, words in sorted(texts.items()):
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k:k + 13]), doc) < doc:
                gone.update(range(k, k + 13))
        expected[doc] = len(words), len(gone), _sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    found = queries.repeated_word_removal(spark, root).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_benchmark_items(spark, root):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    items = defaultdict(set)
    for r in read_table(spark, root, "benchmark").collect():
        own = words(r.text)
        for k in range(max(1, len(own) - 12) if own else 0):
            items[tuple(own[k:k + 13])].add(r.item_id)
    lengths = {len(w) for w in items}
    expected = {}
    for r in read_table(spark, root, "documents").collect():
        own, hit, ids = words(r.text), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                if (window := tuple(own[k:k + n])) in items:
                    hit.update(range(k, k + n))
                    ids |= items[window] - {None}
        expected[r.doc_id] = (len(own), len(hit), len(ids), _sha(",".join(sorted(map(str, ids)))), bool(hit) and 20 * len(hit) >= len(own))
    found = queries.benchmark_contamination(spark, root).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert any(e[1] for e in expected.values())
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
