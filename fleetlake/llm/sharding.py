"""Spreading records over weighted shards by rendezvous hashing.

Each shard draws a number for each record key, a short time for a heavy shard;
the record goes to the shard that draws the shortest. A shard more or less
therefore moves only the records that it wins or gives back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.frames import quoted


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that ``key`` falls to among ``len(weights)`` shards.

    The key's text and the weights decide alone. A shard with twice the weight
    gets twice the keys. All null keys go to one shard.
    """
    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: list[float], buckets: int = 1024) -> DataFrame:
    """Every row of ``rows``, whole in the struct ``doc``, with its ``shard`` and its ``slot`` there.

    Slots count from 0 without gaps. To number a shard without sorting it in
    one task, its rows are dealt into ``buckets`` by a hash of the whole row;
    each bucket is numbered by itself, from the size of the buckets before it.
    Rows with equal or null keys are kept, each in a slot of its own.
    """
    placed = rows.select(F.struct("*").alias("doc"), shard_of(F.col(quoted(key)), weights).alias("shard"),
                         F.xxhash64("*").alias("order")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sizes = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order"))
    return placed.withColumn("place", inside).join(starts, ["shard", "bucket"]).select(
        "doc", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))


def write_shards(rows: DataFrame, key: str, weights: list[float], path: str) -> None:
    """Write ``rows`` to a new folder ``path``, one subfolder ``shard=N`` for each shard."""
    shards = assign_shards(rows, key, weights)
    shards.select("doc.*", F.col("shard").alias("shard")).write.partitionBy("shard").parquet(path)
