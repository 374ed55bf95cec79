"""Upsertable state tables on plain Parquet.

A state table is a folder of change batches, ``<path>/batch=<n>``, each
holding the rows a micro-batch (or batch job) updated. The current state is
the latest change of every key. Writing a batch replaces only its own folder,
so a micro-batch replayed after a failure rewrites the same change and the
table stays exactly-once; each write touches only the keys it changed. Now and
then the whole state is written as a snapshot, ``<path>/_snapshots/batch=<n>``,
so that reading it does not take longer with every batch. Batches that a
snapshot covers are no longer read and may be deleted by the table's owner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import fs

BATCH = "batch"
SNAPSHOTS = "_snapshots"


def write_changes(df: DataFrame, path: str, batch_id: int) -> None:
    """Record the rows of one batch as the latest values of their keys."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={int(batch_id)}")


def next_batch_id(spark: SparkSession, path: str) -> int:
    """One more than the highest batch recorded (0 for a new table)."""
    return 1 + max(_batches(spark, path, None) + _batches(spark, f"{path}/{SNAPSHOTS}", None), default=-1)


def upsert(df: DataFrame, path: str) -> int:
    """Upsert ``df`` as a new batch of changes; returns its batch id."""
    batch_id = next_batch_id(df.sparkSession, path)
    write_changes(df, path, batch_id)
    return batch_id


def _batches(spark: SparkSession, path: str, before_batch: int | None) -> list[int]:
    """The batches recorded in a folder, oldest first."""
    names = [n for n in fs.subfolders(spark, path) if n.startswith(f"{BATCH}=")]
    found = sorted(int(n.split("=", 1)[1]) for n in names)
    return [n for n in found if before_batch is None or n < before_batch]


def last_changes(spark: SparkSession, path: str, before_batch: int) -> DataFrame | None:
    """The rows of the last batch before ``before_batch``; None if there is none."""
    earlier = _batches(spark, path, before_batch)
    return spark.read.parquet(f"{path}/{BATCH}={earlier[-1]}") if earlier else None


def current_state(spark: SparkSession, path: str, keys: list[str], before_batch: int | None = None) -> DataFrame:
    """The latest change of every key; NULL keys form one key.

    Reads the last snapshot and the batches after it. With ``before_batch``,
    only changes of earlier batches count: the state a replayed batch saw the
    first time it ran.
    """
    kept = f"{path}/{SNAPSHOTS}"
    snapshots = [n for n in _batches(spark, kept, before_batch) if fs.exists(spark, f"{kept}/{BATCH}={n}/_SUCCESS")]
    since = snapshots[-1] if snapshots else -1
    newer = [f"{path}/{BATCH}={n}" for n in _batches(spark, path, before_batch) if n > since]
    parts = [spark.read.option("basePath", path).parquet(*newer)] if newer else []
    if snapshots:
        parts.append(spark.read.parquet(f"{kept}/{BATCH}={since}").withColumn(BATCH, F.lit(since)))
    changes = reduce(DataFrame.unionByName, parts) if parts else spark.read.parquet(path).where(F.lit(False))
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in values])).alias("s"))
    return latest.select(*keys, *[F.col(f"s.{c}").alias(c) for c in values])


def write_snapshot(spark: SparkSession, path: str, keys: list[str], batch_id: int) -> None:
    """Record the state after ``batch_id``, so that readers need no older batch."""
    state = current_state(spark, path, keys, before_batch=batch_id + 1)
    state.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/{BATCH}={int(batch_id)}")


def upsert_sink(path: str, keys: list[str], snapshot_every: int = 100):
    """A ``foreachBatch`` function that records each micro-batch's updates, and
    the whole state after every ``snapshot_every`` of them."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, path, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(batch.sparkSession, path, keys, batch_id)
    return sink
