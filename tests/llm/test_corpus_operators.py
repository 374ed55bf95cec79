"""The corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import contamination, embeddings, lines, packing, passages, privacy, sharding, simhash, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The columns besides id and text have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, doc string, score double, n_words string"


def _texts() -> list[tuple]:
    """Prose with copies, shared passages, ties, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgéü") for _ in range(rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = prose(70)
    texts = [prose(rng.randint(0, 120)) for _ in range(60)]
    texts += [f"{prose(9)} {shared} {prose(rng.randint(0, 30))}" for _ in range(12)]
    texts += [texts[3], texts[3], texts[5] + " more", f"{shared}\n{prose(20)}\n{shared}", "", "", "   ", None, "one", "x  y\t\nz", prose(30_000)]
    rows = [(i, t, "a", 0.5, "b") for i, t in enumerate(texts)]
    return [*rows, rows[10], (None, texts[7], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).persist()


def _ranges_seen_before(rows, size: int) -> dict[int, list[bool]]:
    seen: dict[tuple, int] = {}
    found = {}
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        hit = [False] * len(words)
        for k in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[k:k + size]), doc) < doc:
                hit[k:k + size] = [True] * size
        found[doc] = hit
    return found


def test_repeated_words_go_from_all_but_the_first_document(unique):
    rows = {r.doc_id: r.text for r in unique.collect()}
    hits = _ranges_seen_before(rows.items(), substrings.WINDOW)
    found = substrings.drop_repeated_words(unique, "doc_id", "text").collect()
    assert len(found) == len(rows) and any(map(any, hits.values()))
    for row in found:
        hit = hits[row.doc_id]
        words = WORD.findall(rows[row.doc_id] or "")
        assert (row.n_words, row.n_removed) == (len(hit), sum(hit))
        assert row.kept_text == " ".join(w for w, gone in zip(words, hit) if not gone)


def test_passages_cover_what_brute_force_finds(unique):
    hits = _ranges_seen_before(((r.doc_id, r.text) for r in unique.collect()), passages.PASSAGE)
    found = {doc: [False] * len(hit) for doc, hit in hits.items()}
    for row in passages.repeated_passages(unique, "doc_id", "text").collect():
        assert row.earlier < row.doc_id
        found[row.doc_id][row.start:row.start + row.n_words] = [True] * row.n_words
    assert {d for d, hit in hits.items() if any(hit)} == {d for d, hit in found.items() if any(hit)}
    assert not any(b and not a for d in hits for a, b in zip(hits[d], found[d]))


def test_a_passage_between_many_different_texts_is_found_in_all_of_them(spark):
    rng = random.Random(8)

    def prose(n: int) -> str:
        return " ".join(str(rng.randrange(10_000)) for _ in range(n))

    core, sides = prose(30), [prose(20) for _ in range(6)]
    texts = [f"{prose(5)} {rng.choice(sides)} {core} {rng.choice(sides)} {prose(5)}" for _ in range(90)]
    texts += [f"{prose(20)} {core} {prose(20)}" for _ in range(60)]  # these share no more than the core
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    hits = _ranges_seen_before(enumerate(texts), passages.PASSAGE)
    found = {doc: [False] * len(hit) for doc, hit in hits.items()}
    for row in passages.repeated_passages(docs, "doc_id", "text").collect():
        found[row.doc_id][row.start:row.start + row.n_words] = [True] * row.n_words
    assert found == hits


def _fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_the_components_of_near_fingerprints(unique):
    rows = {r.doc_id: _fingerprint(r.text) for r in unique.collect()}
    group = {d: d for d in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if (rows[a] ^ rows[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = simhash.near_duplicates(unique, ["doc_id"], "text", shingle=4, max_bits=4).collect()
    assert {r.doc.doc_id: r.fingerprint % (1 << 64) for r in found} == rows
    assert {r.doc.doc_id: r["first"].doc_id for r in found} == group


def test_near_links_join_crowded_cells(spark):
    near = [(1 << a) | (1 << b) for a in range(64) for b in range(a)]
    points = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in near], "fingerprint bigint")
    links = simhash.near_links(points, 4)
    assert links.count() < 200 * len(near)
    root = {p: p for p in near}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in {tuple(r) for r in links.collect()}:
        root[find(a % (1 << 64))] = find(b % (1 << 64))
    assert len({find(p) for p in near}) == 1


def test_one_document_of_each_group_stays_with_its_columns(docs):
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text", shingle=4, max_bits=4)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs, ["doc_id"], "text", 4, 4).select("first.doc_id").distinct()
    assert kept.count() == groups.count()


def test_line_runs_are_kept_once(docs):
    found = lines.drop_repeated_lines(docs.dropDuplicates(), "doc_id", "text")
    left = Counter(" ".join(line.split()) for r in found.collect() for line in (r.kept_text or "").split("\n"))
    given = {" ".join(line.split()) for r in docs.collect() for line in (r.text or "").split("\n")}
    long = {line for line in given if len(line.split()) >= lines.RUN_WORDS}
    assert long and all(left[line] == 1 for line in long)
    assert found.count() == docs.dropDuplicates().count()


def test_repeated_runs_of_short_lines_go_wherever_they_stood_first(spark):
    """Few different lines, so that each has been seen alone or in other surroundings before most runs."""
    rng = random.Random(8)
    known = ["", "", "one", "two words", "all rights reserved", "four words on it", "a line of six short words", " ".join("abcdefghijkl")]
    texts = ["all rights reserved", "x\ntwo words\ny", "four words on it\nall rights reserved\na line of six short words",
             "four words on it\nall rights reserved\na line of six short words"]
    texts += ["\n".join(rng.choice(known) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                if len(" ".join(run).split()) >= lines.RUN_WORDS:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        expected[doc] = "\n".join(line for k, line in enumerate(own) if k not in gone), len(gone)
    found = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id", "text").collect()
    assert expected[3] == ("", 3)
    assert {r.doc.doc_id: (r.kept_text, r.n_removed) for r in found} == expected


def test_a_text_of_many_repeated_lines_keeps_the_first(spark):
    line = "the same ten words stand on each line of it"
    docs = spark.createDataFrame([(1, "\n".join([line] * 400_000)), (2, f"a\n\n{line}\nb"), (3, "\n" * 100_000)], "doc_id int, text string")
    found = {r.doc.doc_id: (r.kept_text, r.n_removed) for r in lines.drop_repeated_lines(docs, "doc_id", "text").collect()}
    assert found == {1: (line, 399_999), 2: ("a\n\nb", 1), 3: ("\n" * 100_000, 0)}


def test_benchmark_passages_are_all_found(docs, spark):
    rows = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(rows[2].split()[:40]).upper()), (2, "ONE"), (3, rows[61]), (3, rows[61]), (4, ""), (5, None), (None, "x y, z"), (7, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    windows = {(i, tuple(w[k:k + 13])) for i, t in items for w in [words(t)] if w for k in range(max(1, len(w) - 12))}
    found = contamination.find_passages(docs, "text", ["doc_id"], benchmark, "item_id", "text").collect()
    assert len(found) == docs.count()
    for row in found:
        own = words(rows[row.doc.doc_id])
        hit, ids = set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k] == window[0] and tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= {item} - {None}
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(own), len(hit), ids)


def test_one_word_repeated_many_times_is_one_long_match(spark):
    """Every place in the text matches every place in the item."""
    benchmark = spark.createDataFrame([(1, "ha " * 300), (2, "ha " * 20 + "ho")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "ha " * 150_000), (2, "so " + "ha " * 14 + "ho")], "doc_id bigint, text string")
    found = {r.doc.doc_id: r for r in contamination.find_passages(docs, "text", ["doc_id"], benchmark, "item_id", "text").collect()}
    assert (found[1].n_words, found[1].n_hit, set(found[1]["items"])) == (150_000, 150_000, {1, 2})
    assert max(m.words for m in found[1].matches) == 300
    assert (found[2].n_words, found[2].n_hit, set(found[2]["items"])) == (16, 15, {1, 2})
    assert (2, 6, 1, 15) in {tuple(m) for m in found[2].matches}


def test_benchmark_groups_add_up(docs, monkeypatch):
    benchmark = docs.where("doc_id IN (2, 61, 70)").select("doc_id", "text")

    def digest():
        found = contamination.find_passages(docs, "text", ["doc_id"], benchmark, "doc_id", "text")
        return Counter((r.doc.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in found.collect())

    whole = digest()
    monkeypatch.setattr(contamination, "ITEMS_BYTES", 10)
    assert digest() == whole


def test_no_benchmark_leaves_every_document(docs, spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination.decontaminate(docs, "text", none, "item_id", "text").count() == docs.count()


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_pieces_give_back_every_document(unique):
    pieces = packing.token_pieces(unique, "doc_id", "text", _tokenizer_file())
    placed = packing.assign_sequences(pieces, "doc_id").select("piece.*", "sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    for row in unique.collect():
        own = sorted((p.start, bytes(p.tokens)) for p in placed if p.doc_id == row.doc_id)
        ids = np.frombuffer(b"".join(t for _, t in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
    for sequence in {p.sequence_id for p in placed}:
        at = 0
        for p in sorted((p for p in placed if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024


def test_tightest_sequence_is_found():
    rng, open_ = random.Random(5), packing.OpenSequences(1024)
    rooms: list[int] = []
    for k in range(3000):
        length = rng.randint(1, 1024)
        found = open_.tightest(length)
        best = min((r for r in rooms if r >= length), default=None)
        assert (found and found[0]) == best
        if best:
            rooms.remove(best)
        left = (best or 1024) - length
        open_.put(left, k, 0)
        rooms += [left] if left else []


def test_the_text_of_a_special_token_gets_its_id():
    with open(_tokenizer_file(), encoding="utf-8") as f:
        tokenizer = packing.TextTokenizer(f.read())
    plain = Tokenizer.from_file(_tokenizer_file())
    for text in ("x<|endoftext|>", "<|endoftext|>", "a <|endoftext|> b<|endoftext", "x"):
        assert list(tokenizer.encode(text)) == plain.encode(text, add_special_tokens=False).ids


def test_long_white_space_is_tokenised():
    with open(_tokenizer_file(), encoding="utf-8") as f:
        tokenizer = packing.TextTokenizer(f.read())
    text = "a" + " " * 40_000 + "b<|endoftext|>"
    assert list(tokenizer.encode(text)) == tokenizer.whole.encode(text, add_special_tokens=False).ids


def test_shards_are_numbered_and_grow_into_the_new_one(docs):
    rows = sharding.assign_shards(docs, "doc_id", [1.0, 1.0, 2.0], buckets=4).select(
        "shard", "slot", sharding.shard_of(F.col("doc.doc_id"), [1.0, 1.0, 2.0, 1.0]).alias("grown")).collect()
    assert len(rows) == docs.count() and all(r.grown in (r.shard, 3) for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_heavier_shards_get_more(spark):
    counts = Counter(r[0] for r in spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 3.0])).collect())
    assert abs(counts[1] / 20_000 - 0.75) < 0.02


def test_vectors_link_by_cosine_within_their_label(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    vectors = (centres[rng.integers(0, 40, 600)] + 0.1 * rng.normal(size=(600, 8))).astype(np.float32)
    vectors[:5] = vectors[5]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [None] * 8, 1), (903, [float("nan")] * 8, 1), (904, vectors[0].tolist(), None), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(600) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, "vec_id", "embedding", "label").collect()}
    links = np.array([found[i].n_links for i in range(600)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    assert all((found[i].n_links, found[i].component) == (0, i) for i in range(900, 906))


def test_enough_cells_are_visited_where_no_trial_vector_has_a_neighbour(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (vectors @ vectors.T - np.eye(2000)).max() < 0.93
    points = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "node bigint, label bigint, vector array<double>")
    grid = embeddings.build_grid(points, 0.93)
    near = vectors + 0.35 * rng.normal(size=vectors.shape) / 32 ** 0.5
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    ours, theirs = grid.nearest(vectors), grid.nearest(near)
    met = (ours == theirs[:, :1]).any(axis=1) | (theirs == ours[:, :1]).any(axis=1)
    assert met[(vectors * near).sum(axis=1) >= 0.93].mean() >= 0.99


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (2, [1.0, 2.0, 3.0], 1), (3, [1.0, 2.0, 3.1], 1), (4, [3.0, -2.0, 1.0], 1), (5, [1.0, 2.0, 3.0], 2),
            (6, [1.0], 1), (7, [2.0], 1), (8, [-1.0], 1), (9, [1.0, 2.0], 1), (10, [1.0, 2.0, 3.0, 0.0], 1), (11, [1.0, 2.0, 3.0, 0.1], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label bigint")
    found = embeddings.near_duplicate_vectors(table, "vec_id", "embedding", "label").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 6), (8, 0, 8), (9, 0, 9), (10, 1, 10), (11, 1, 10)]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    assert [tuple(r) for r in embeddings.near_duplicate_vectors(table, "vec_id", "embedding", "label").collect()] == [(1, 0, 1)]


def test_segments_hold_the_best_sum():
    rng = random.Random(2)
    for _ in range(300):
        scores = np.array([rng.choice([-2.0, -1.0, -0.5, 1.0, 2.0]) for _ in range(rng.randint(1, 25))])
        best = max(0.0, max(scores[a:b].sum() for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)))
        found = toxicity.segments(scores, 0.5)
        assert max([s for _, _, s in found], default=0.0) == best == toxicity.best_sums(scores, np.array([0, len(scores)]))[0]
        assert all(scores[a:b].sum() == s for a, b, s in found)


def test_toxic_words_are_learnt(spark):
    """The insults are made-up words."""
    rng = random.Random(4)
    plain, bad = [f"w{k}" for k in range(300)], ["grumbazol", "snorfik", "blatwurz"]
    rows = []
    for k in range(1200):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 80))]
        if k % 4 == 0:
            words[1:1] = [rng.choice(bad) for _ in range(3)]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn(table.where("doc_id < 900"), "doc_id", "text", table, "toxic")
    held = toxicity.score(table.where("doc_id >= 900"), "text", ["toxic"], model).collect()
    assert sum((r.score >= 0.5) == bool(r.doc.toxic) for r in held) / len(held) > 0.97
    empty = spark.createDataFrame([("",), (None,)], "text string")
    assert all(0 <= r.score < 0.5 and not r.passages for r in toxicity.score(empty, "text", [], model).collect())


def test_no_labels_give_every_text_a_score(docs, spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.learn(docs, "doc_id", "text", none, "toxic")
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, "text", ["doc_id"], model).collect())


PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_is_found_where_plain_patterns_find_it(spark):
    """Addresses and numbers are random characters."""
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab1234.@+-_ ()é") for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    texts += ["é 4111 1111 1111 1111 a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 +1 (375) 555-4393", "", None, "a" * 200_000 + "1" * 200_000]
    rows = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc] if row.doc < len(texts) - 1 else ""
        for kind, pattern in PERSONAL.items():
            expected = []
            for m in re.finditer(pattern, text or ""):
                digits = [int(c) for c in m.group() if c in "0123456789"]
                check = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
                if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m.group().split(".")),
                        "card": 13 <= len(digits) <= 19 and check, "phone": 9 <= len(digits) <= 15}[kind]:
                    expected.append((m.start(), m.end(), m.group()))
            assert [tuple(x) for x in row[kind]] == expected, (kind, text)


def test_a_word_that_gives_an_address_away_is_found(spark):
    """The name and the address are made up."""
    texts = [f"note {k} from zorblin about {k * 7} things, write to zz@example.org please {k}" for k in range(6)] + ["a note about things, please"] * 300
    rows = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text").where("doc < 6").collect()
    assert all("zorblin" in {t.value for t in r.term} and "things" not in {t.value for t in r.term} for r in rows)
    text = spark.createDataFrame([("write to a@b.c now",)], "text string")
    label = F.array(F.struct(F.lit(9).alias("start"), F.lit(14).alias("end"), F.lit("email").alias("label")))
    assert text.select(privacy.redact(F.col("text"), label)).first()[0] == "write to [email] now"


def test_a_word_that_gives_an_address_away_is_found_where_the_address_is_gone(spark):
    """The name and the address are made up."""
    texts = [f"note {k} from zorblin about {k * 7} things, write to zz@example.org please {k}" + " far" * 40 + " Zorblin" for k in range(6)]
    texts += ["Zorblin, or zorblins? é ZORBLIN!", None] + ["a note about things, please, not far"] * 300
    rows = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text").collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = [m.span() for m in re.finditer(r"\bzorblin\b", texts[row.doc] or "", re.IGNORECASE)]
        assert [(t.start, t.end) for t in row.term if t.value == "zorblin"] == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none, ["doc_id"], "text", 4, 4).count() == 0
    assert substrings.drop_repeated_words(none, "doc_id", "text").count() == 0
    assert passages.repeated_passages(none, "doc_id", "text").count() == 0
    assert lines.drop_repeated_lines(none, "doc_id", "text").count() == 0
    assert sharding.assign_shards(none, "doc_id", [1.0]).count() == 0
    assert packing.assign_sequences(packing.token_pieces(none, "doc_id", "text", _tokenizer_file()), "doc_id").count() == 0
    assert privacy.find_personal_data(none, "doc_id", "text").count() == 0


def test_every_stage_of_the_pipeline_takes_odd_rows(docs, spark, tmp_path):
    import corpus_pipeline

    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, "one two three")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(60)], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).schema.names == docs.schema.names
    assert corpus_pipeline.run(spark, root).count() > 0
