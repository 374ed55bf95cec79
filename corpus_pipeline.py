"""From a folder of documents to packed training sequences.

Each stage is a function (spark, docs, root) that returns a DataFrame; it works
on all documents that the stage before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import contamination, lines, packing, simhash
from fleetlake.llm.frames import keep_table
from fleetlake.llm.queries import SEQUENCE_TOKENS, toxicity_scores, tokenizer_file
from fleetlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that score as toxic; empty and null texts stay."""
    return toxicity_scores(spark, root, docs, docs.columns).where("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete runs of lines that stand in an earlier document or further up; every document stays."""
    found = lines.drop_repeated_lines(docs, "doc_id", "text")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle=4, max_bits=4)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents of which a twentieth or more are benchmark passages."""
    return contamination.decontaminate(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer_file(), SEQUENCE_TOKENS)
    return packing.assign_sequences(pieces, "doc_id", SEQUENCE_TOKENS).select("piece.*", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` in ``root``; each starts from the written result of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep_table(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, root)
