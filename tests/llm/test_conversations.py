"""Conversation repair against every possible repair, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import conversations
from fleetlake.llm.queries import conversation_repairs

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, mark int"


def _every_repair(kinds: bytes) -> tuple[int, str]:
    """The cheapest of all repairs with at most two inserted turns in a row."""
    found = []
    inserts = ["", "u", "a", "ua", "au"]
    for gaps in itertools.product(inserts, repeat=len(kinds) + 1):
        for edits in itertools.product("DKua", repeat=len(kinds)):
            cost, audit, roles = 3 * len(gaps[0]), "I" * len(gaps[0]), gaps[0]
            for kind, edit, gap in zip(kinds, edits, gaps[1:]):
                unfit, broken = kind & conversations.UNFIT, kind & conversations.BROKEN
                if unfit and edit != "D":
                    break
                cost += {"D": 4, "K": 0}.get(edit, 3) + (3 if broken and edit != "D" else 0) + 3 * len(gap)
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
                roles += {"D": "", "K": "sua?"[kind & 3]}.get(edit, edit) + gap
            else:
                if SOUND.fullmatch(roles):
                    found.append((cost, audit))
    return min(found)


def test_search_finds_the_cheapest_repair():
    rng = random.Random(2)
    shapes = [bytes(shape) for n in range(3) for shape in itertools.product((0, 1, 2, 3, 5, 6, 9), repeat=n)]
    shapes += [bytes(rng.choice((0, 1, 2, 3, 4, 5, 6, 10)) for _ in range(3)) for _ in range(15)]
    for kinds in shapes:
        assert conversations.search(kinds) == _every_repair(kinds)


def test_search_takes_time_in_proportion():
    rng = random.Random(4)
    cost, audit = conversations.search(bytes(rng.choice((0, 1, 2, 3, 5, 10)) for _ in range(100_000)))
    assert cost > 0 and len(audit) >= 100_000


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),                        # sound
        (2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 2, "user", "Why?"),      # a repeat, no answer
        (3, 5, "assistant", " \t"), (3, 9, None, None), (3, None, "user", "No number."),     # blanks, a null role and turn
        (4, 0, "user", "It breaks"), (4, 1, "tool", "Done."),
        (None, 0, "user", "Whose?"), (None, 1, "assistant", "Nobody's."),
    ]
    rows += [(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}. " + "long " * 2_000 + "end.") for i in range(300)]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(3)


def test_faults_and_repairs(turns):
    found = {r.conversation: tuple(r)[1:] for r in conversations.find_repairs(turns, "conv_id", "turn", "role", "text").collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (0, 0, 1, 0, 1, 7, "KKDI"),
        3: (3, 2, 0, 0, 1, 11, "KDDI"),
        4: (0, 0, 0, 1, 1, 6, "KR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        5: (0, 0, 0, 0, 0, 0, "K" * 300),
    }


def test_repaired_turns_and_their_digest(spark, turns):
    columns = ["conv_id", "turn", "role", "text"]
    repairs = conversations.find_repairs(turns, *columns)
    repaired = conversations.apply_repairs(turns, *columns, repairs)
    rows = [tuple(r) for r in repaired.where("conversation IN (2, 3, 4)").orderBy("conversation", "position").collect()]
    assert rows == [(2, 0, "system", "Be brief."), (2, 1, "user", "Why?"), (2, 2, "assistant", ""),
                    (3, 0, "user", "No number."), (3, 1, "assistant", ""),
                    (4, 0, "user", "It breaks"), (4, 1, "assistant", "Done.")]
    known = turns.select("conv_id").union(spark.createDataFrame([(77,)], "conv_id bigint"))
    found = {r.conv_id: r for r in conversation_repairs(turns, known).collect()}
    assert found[4].repaired_sha256 == hashlib.sha256(b"user:It breaks\nassistant:Done.").hexdigest()
    assert (found[77].cost, found[77].audit, found[77].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    long = "\n".join(f"{r.role}:{r.text}" for r in turns.where("conv_id = 5").orderBy("turn").collect())
    assert found[5].repaired_sha256 == hashlib.sha256(long.encode()).hexdigest()


def test_no_conversations(turns):
    none = turns.where(F.lit(False))
    assert conversation_repairs(none, none).count() == 0
