"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

They apply the operators of this package to the whole ``documents``,
``embeddings`` and ``benchmark`` tables and reduce the results to ids, counts
and digests that are small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import contamination, conversations, divergence, embeddings, lines, packing, passages, privacy, quality, sharding, simhash, substrings, toxicity
from fleetlake.llm.frames import keep_table
from fleetlake.sources.tables import read_table

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 1024
SHARDS = 16


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links to near-duplicates of its label, and its group."""
    rows = read_table(spark, root, "embeddings")
    found = embeddings.near_duplicate_vectors(rows, "vec_id", "embedding", "label", least=0.93)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark passages, and of which items."""
    found = contamination.find_passages(_texts(spark, root), "text", ["doc_id"], read_table(spark, root, "benchmark"), "item_id", "text")
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def _held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str, docs: DataFrame, carry: list[str]) -> DataFrame:
    """Scores of ``docs`` by what the labels that are not held out teach."""
    labels = read_table(spark, root, "labels").where(~_held_out(F.col("doc_id")))
    return toxicity.score(docs, "text", carry, toxicity.learn(docs, "doc_id", "text", labels, "toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score, its verdict, and the number of toxic passages."""
    found = toxicity_scores(spark, root, _texts(spark, root), ["doc_id"])
    return found.select("doc.doc_id", _held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of lines deleted as repeats, and a digest of the text that is left."""
    found = lines.drop_repeated_lines(_texts(spark, root), "doc_id", "text")
    return found.select("doc.doc_id", "n_removed", F.length("kept_text").alias("kept_chars"), F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_word_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document repeats from earlier ones, and a digest of the words that are left."""
    found = substrings.drop_repeated_words(_texts(spark, root), "doc_id", "text")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The long passages of each document that an earlier one holds too."""
    return passages.repeated_passages(_texts(spark, root), "doc_id", "text").withColumnRenamed("earlier", "earlier_doc_id")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in each document: counts, positions and a digest of the positions."""
    found = privacy.find_personal_data(_texts(spark, root), "doc_id", "text")

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))

    def places(*kinds: str) -> Column:
        return F.array_join(F.concat(*map(listed, kinds)), ",")

    return found.select(F.col("doc").alias("doc_id"), *[F.size(k).cast("bigint").alias(f"n_{k}") for k in privacy.PATTERNS],
                        F.sha2(places(*privacy.PATTERNS), 256).alias("base_sha256"), places(*privacy.PATTERNS, "term").alias("spans"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.token_pieces(_texts(spark, root), "doc_id", "text", tokenizer_file(), SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    placed = packing.assign_sequences(pieces, "doc_id", SEQUENCE_TOKENS)
    return placed.select("piece.doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens", "sequence_id", "offset")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its near-duplicate group."""
    found = simhash.near_duplicates(_texts(spark, root), ["doc_id"], "text", shingle=4, max_bits=4)
    return found.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("first.doc_id").alias("component_id"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard by rendezvous hashing, its place there, and its shard if there were one more."""
    rows = sharding.assign_shards(_texts(spark, root), "doc_id", [1.0] * SHARDS)
    text: Column = F.coalesce("doc.text", F.lit(""))
    return rows.select("doc.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
                       sharding.shard_of(F.col("doc.doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return divergence.audit_sources(read_table(spark, root, "documents"), "text", "lang", "source")


def conversation_repairs(turns: DataFrame, known: DataFrame) -> DataFrame:
    """The faults of each conversation, its cheapest repair and a digest of the repaired turns.

    ``known`` lists the ids (``conv_id``) of all conversations; those without ``turns`` have no faults and an empty repair.
    """
    columns = ["conv_id", "turn", "role", "text"]
    found = keep_table(conversations.find_repairs(turns, *columns), "conversation-repairs")
    digests = conversations.digest_turns(conversations.apply_repairs(turns, *columns, found)).withColumnRenamed("conversation", "repaired")
    ids = known.select("conv_id").distinct()
    rows = ids.join(found, F.col("conv_id").eqNullSafe(F.col("conversation")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return rows.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                       F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """The flaws of each document, how much it reads like documents labelled good, and whether to keep it."""
    return quality.judge_texts(read_table(spark, root, "documents"), "doc_id", "text", read_table(spark, root, "labels"), "quality").withColumnRenamed("doc", "doc_id")
