"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are first cut into full windows. What remains
of each goes, longest first, into the open sequence that it fills best; a
segment tree over the remaining capacities finds that sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetlake.llm.frames import quoted

#: How a byte-level BPE tokenizer of this kind splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken's split runs out of stack on longer white space.
LONG_SPACE = 1 << 15


class TextTokenizer:
    """Token ids of texts, as the ``tokenizers`` library gives them from its file.

    The library's own merging is slow on texts of many rare words. ``tiktoken``
    merges by the same ranks, which are the ids of the file's vocabulary, and
    gives the same ids several times faster; texts that it cannot split, or
    that hold the text of a special token, go through ``tokenizers`` itself.
    """

    def __init__(self, content: str):
        self.whole = Tokenizer.from_str(content)
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {_token_bytes(token): i for token, i in self.whole.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.long_space = re.compile(r"\s{%d}" % LONG_SPACE)
        self.special = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, without special tokens around it."""
        if self.special.search(text) or (len(text) >= LONG_SPACE and self.long_space.search(text)):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def _token_bytes(token: str) -> bytes:
    return bytes(BYTE_LETTERS[c] for c in token)


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer_file: str, sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenised documents, cut into pieces of at most ``sequence_tokens``.

    Returns ``key``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``tokens``, the piece's ids as little-endian
    unsigned 32-bit numbers. Each document ends with ``end_id``; an empty or
    null text is that id alone. Repeated and null keys are kept.

    The tokenizer file is read once, on the machine that starts the job, and
    sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(quoted(key)).alias("key"), F.col(quoted(text)).cast("string").alias("text"))
    schema = T.StructType([rows.schema["key"], *T.StructType.fromDDL("start bigint, length bigint, doc_tokens bigint, tokens binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextTokenizer(content.value)

        def batch_of(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            row, *columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row)), *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                names=schema.names)

        for batch in batches:
            pieces, held = [], 0
            for row, value in enumerate(batch.column(1)):
                ids = np.array([*tokenizer.encode(value.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), sequence_tokens):
                    part = ids[start:start + sequence_tokens]
                    pieces.append((row, start, len(part), len(ids), part.tobytes()))
                held += len(ids)
                if held > 1 << 21:
                    yield batch_of(batch.column(0), pieces)
                    pieces, held = [], 0
            if pieces:
                yield batch_of(batch.column(0), pieces)

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


class OpenSequences:
    """Sequences with room left, in a segment tree over the remaining capacity."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.held = [0] * (2 * self.size)  # open sequences below each node
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.held[node] += change
            node >>= 1

    def put(self, room: int, sequence: int, filled: int) -> None:
        if room:
            self.open[room].append((sequence, filled))
            self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out the sequence with the least room that ``length`` fits: (room, sequence, filled)."""
        node, held = length + self.size, self.held
        while not held[node]:
            while node & 1:  # a right child: what has more room lies beside its parents
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if held[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return (room, *self.open[room].pop())


def assign_sequences(pieces: DataFrame, key: str, sequence_tokens: int = 1024) -> DataFrame:
    """Each piece, whole in the struct ``piece``, with its ``sequence_id`` and the ``offset`` there.

    ``pieces`` needs ``key``, ``start`` and ``length``. Pieces are dealt at
    random over the shuffle partitions, and each partition is packed by itself;
    with more than some hundred pieces each, that costs next to no padding.
    Pieces of one sequence follow each other from offset 0 without gaps.
    """
    rows = (pieces.select(F.struct("*").alias("piece"), F.col("length").cast("bigint").alias("length"), F.xxhash64(quoted(key), "start").alias("order"))
            .repartition("order").sortWithinPartitions(F.desc("length"), "order").drop("order"))
    schema = T.StructType([rows.schema["piece"], *T.StructType.fromDDL("sequence_id bigint, offset bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, sequences = TaskContext.get().partitionId() << 40, OpenSequences(sequence_tokens)
        for batch in batches:
            places = []
            for length in batch.column(1).to_pylist():
                room, sequence, filled = sequences.tightest(length) or (sequence_tokens, following, 0)
                following += not filled
                places.append((sequence, filled))
                sequences.put(room - length, sequence, filled + length)
            ids, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())], names=schema.names)

    return rows.mapInArrow(run, schema)
