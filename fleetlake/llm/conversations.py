"""Repairing the structure of conversations at the least cost.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant. Turns may be kept, given another
role, deleted, or empty ones inserted. The cheapest edits are found by a
depth-first branch and bound over the turns of each conversation.

The search sees one byte for each turn, not its text. Texts are read in order
afterwards, so a conversation never has to fit into memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import quoted

SPACE = " \t\n\v\f\r"
#: Costs of edits, and of leaving a text that breaks off.
REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: A turn's byte: its role's place in this text, plus these flags.
ROLES = "sua"
OTHER, BROKEN, UNFIT = 3, 4, 8
#: What a conversation has so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What a user or assistant turn, whichever is due, leads to.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)
NEVER = 1 << 60
#: Longest conversation whose repair is remembered for others of the same shape.
SHORT = 64


def _kept(state: int, role: int) -> int | None:
    """The state after a turn keeps its role, if it may."""
    if role == ROLES.index("s"):
        return SYSTEM if state == START else None
    due = DUE[state]
    return due if role == (ROLES.index("u") if due == USER else ROLES.index("a")) else None


def _edits(kind: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn in this state, in ASCII order: letter, cost and next state."""
    allowed = [("D", DELETE, state)]
    if not kind & UNFIT:
        broken = TRUNCATED if kind & BROKEN else 0
        kept = _kept(state, kind & 3)
        if kept is not None:
            allowed.append(("K", broken, kept))
        allowed.append(("R", REROLE + broken, DUE[state]))
    return allowed


EDITS = [[_edits(kind, state) for state in DUE] for kind in range(16)]


def suffix_bounds(kinds: bytes) -> list[array]:
    """For each state, the least cost of the turns from each place on."""
    bounds = [array("q", [NEVER]) * (len(kinds) + 1) for _ in DUE]
    for i in range(len(kinds), -1, -1):
        if i == len(kinds):
            least = [0 if state in COMPLETE else NEVER for state in DUE]
        else:
            least = [min(cost + bounds[to][i + 1] for _, cost, to in EDITS[kinds[i]][state]) for state in DUE]
        for state, once in DUE.items():
            # A third inserted turn only repeats what the first one leads to.
            bounds[state][i] = min(least[state], INSERT + least[once], 2 * INSERT + least[DUE[once]])
    return bounds


def search(kinds: bytes) -> tuple[int, str]:
    """The least cost of a repair and its edits, a letter each; of equally cheap ones the first in ASCII order.

    Branches are visited in ASCII order of their edits. So what was seen
    before is never later in that order, and a branch has to be cheaper: than
    the best repair so far by its bound, and than any earlier way to the same
    place and state. The bounds are attained, so dearer branches are cut from
    the start, and the work grows with the number of turns.
    """
    bounds = suffix_bounds(kinds)
    seen = [array("q", [NEVER]) * (len(kinds) + 1) for _ in DUE]
    best, audit, path = bounds[START][0] + 1, "", bytearray()
    stack = [(0, START, 0, 0, "")]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost + bounds[state][i] >= best or cost >= seen[state][i]:
            continue
        seen[state][i] = cost
        path[depth:] = edit.encode()
        depth = len(path)
        if i == len(kinds) and state in COMPLETE:
            best, audit = cost, path.decode()
            continue
        branches = [(i, DUE[state], cost + INSERT, depth, "I")]
        if i < len(kinds):
            branches += [(i + 1, to, cost + extra, depth, edit) for edit, extra, to in EDITS[kinds[i]][state]]
        stack += sorted(branches, key=lambda b: b[4], reverse=True)
    return best, audit


_remembered = lru_cache(1 << 16)(search)


def cheapest_repair(kinds: bytes) -> tuple[int, str]:
    return _remembered(kinds) if len(kinds) <= SHORT else search(kinds)


def _runs(keys: pa.Array) -> list[int]:
    """Where each run of equal keys begins, and the number of keys."""
    values = keys.to_pylist()
    return [i for i, v in enumerate(values) if i == 0 or v != values[i - 1]] + [len(values)]


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with null roles and texts as a space."""
    def said(name: str) -> Column:
        return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(" "))

    return rows.select(F.col(quoted(conversation)).alias("conversation"), F.col(quoted(turn)).cast("bigint").alias("turn"),
                       said(role).alias("role"), said(text).alias("text")).withColumn("mark", F.xxhash64("role", "text"))


#: Turns are taken by number, nulls first as Spark sorts them; the mark settles ties.
ORDER = ["conversation", "turn", "mark"]
FOUND = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def find_repairs(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Returns ``conversation``, the missing turn numbers (``gaps``), the number
    of ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of each
    counts), of neighbours whose roles may not follow each other
    (``illegal``), the ``cost`` and the edits (``audit``): K keeps a turn, R
    gives it the role that is due, D deletes it, I inserts an empty turn. Blank
    and duplicate turns are always deleted.

    Null turns come first and leave no gap; null roles and texts are a space,
    null conversations one conversation. Turns with the same number are in a
    fixed but arbitrary order; roles are told apart by their first letter.
    """
    turns = _turns(rows, conversation, turn, role, text)
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    kind = F.when((F.col("role") == "") | (initial == 0), OTHER).otherwise(initial - 1)
    flaw = F.when(last == "", UNFIT).when(~last.isin(".", "!", "?"), BROKEN).otherwise(0)
    narrow = turns.select("conversation", "turn", "mark", (kind + flaw).cast("int").alias("kind"))

    def repaired(turn: np.ndarray, known: np.ndarray, mark: np.ndarray, kind: np.ndarray) -> tuple:
        first = np.zeros(len(mark), bool)
        first[np.unique(mark, return_index=True)[1]] = True
        blank = (kind & UNFIT) > 0
        duplicate = ~first & ~blank
        role, cut = kind & 3, ((kind & BROKEN) > 0) & ~duplicate
        numbers = turn[known]
        gaps = int(numbers.max()) - int(numbers.min()) + 1 - len(np.unique(numbers)) if len(numbers) else 0
        s, u, a = map(ROLES.index, "sua")
        before, after = role[:-1], role[1:]
        legal = ((before == s) & (after == u)) | ((before == u) & (after == a)) | ((before == a) & (after == u))
        return gaps, int(blank.sum()), int(duplicate.sum()), int(cut.sum()), int((~legal).sum()), \
            *cheapest_repair((role + BROKEN * cut + UNFIT * (blank | duplicate)).astype(np.uint8).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in FOUND.split(", ")]
        held: list[list[np.ndarray]] = []
        key = None

        def result(done: list[tuple], keys: list) -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays([pa.array(keys, key_type), *map(pa.array, columns)], names=["conversation", *names])

        for batch in batches:
            key_type = batch.column(0).type
            columns = [batch.column(1).fill_null(0).to_numpy(), batch.column(1).is_valid().to_numpy(zero_copy_only=False),
                       batch.column(2).to_numpy(), batch.column(3).to_numpy()]
            starts, done, keys = _runs(batch.column(0)), [], []
            for a, b in zip(starts, starts[1:]):
                name = batch.column(0)[a].as_py()
                if held and name != key:
                    done.append(repaired(*map(np.concatenate, zip(*held))))
                    keys.append(key)
                    held = []
                key = name
                held.append([c[a:b] for c in columns])
            if done:
                yield result(done, keys)
        if held:
            yield result([repaired(*map(np.concatenate, zip(*held)))], [key])

    of = narrow.schema["conversation"].dataType.simpleString()
    return narrow.repartition("conversation").sortWithinPartitions(*ORDER).mapInArrow(run, f"conversation {of}, {FOUND}")


def apply_repairs(rows: DataFrame, conversation: str, turn: str, role: str, text: str, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conversation``, ``position`` from 0, ``role`` and ``text``.

    ``repairs`` comes from :func:`find_repairs` on the same rows. The turns of
    a conversation lie in one partition, in order.
    """
    turns = _turns(rows, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    # The edits come in front of the turns of their conversation.
    heads = repairs.select("conversation", "audit")
    both = turns.unionByName(heads, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(
        ORDER[0], F.col("audit").isNull(), *ORDER[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, position, due = "", 0, 0, "user"
        for batch in batches:
            take, roles, places, keys = [], [], [], []

            def put(row: int, source: int | None, role: str) -> None:
                nonlocal position, due
                take.append(source)
                keys.append(row)
                roles.append(role)
                places.append(position)
                position += 1
                due = "assistant" if role[:1] == "u" else "user"

            def inserted(row: int) -> None:
                nonlocal at
                while edits[at:at + 1] == "I":
                    put(row, None, due)
                    at += 1

            for row, (own, audit) in enumerate(zip(batch.column("role").to_pylist(), batch.column("audit").to_pylist())):
                if audit is not None:
                    edits, at, position, due = audit, 0, 0, "user"
                else:
                    edit = edits[at]
                    at += 1
                    if edit != "D":
                        put(row, row, own if edit == "K" else due)
                inserted(row)
            texts = batch.column("text").take(pa.array(take, pa.int64())).fill_null("")
            yield pa.RecordBatch.from_arrays([batch.column("conversation").take(pa.array(keys, pa.int64())), pa.array(places, pa.int64()),
                                              pa.array(roles, pa.string()), texts], names=["conversation", "position", "role", "text"])

    of = turns.schema["conversation"].dataType.simpleString()
    return both.mapInArrow(run, f"conversation {of}, position bigint, role string, text string")


def digest_turns(turns: DataFrame) -> DataFrame:
    """For each repaired conversation, the SHA-256 of its lines ``role:text``.

    ``turns`` comes from :func:`apply_repairs`. Conversations without turns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, digests = [], []
        lines = None
        for batch in batches:
            key_type = batch.column(0).type
            for key, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if position == 0:
                    if lines is not None:
                        digests.append(lines.hexdigest())
                    keys.append(key)
                    lines = hashlib.sha256()
                else:
                    lines.update(b"\n")
                lines.update(f"{role}:{text}".encode())
            if digests:
                yield pa.RecordBatch.from_arrays([pa.array(keys[:len(digests)], key_type), pa.array(digests)], names=["conversation", "sha256"])
                keys, digests = keys[len(digests):], []
        if lines is not None:
            yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array([lines.hexdigest()])], names=["conversation", "sha256"])

    return turns.mapInArrow(run, f"conversation {turns.schema['conversation'].dataType.simpleString()}, sha256 string")
