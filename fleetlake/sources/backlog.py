"""Reading a large backlog of envelope files in micro-batches of limited size.

A file stream can only be limited by files. So the backlog is laid out anew:
for each topic, files of at most ``limit`` messages, in offset order, of which
a stream takes one at a time. (Kafka needs none of this: see
``KafkaTransport.max_offsets_per_trigger``.)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import fs
from .transport import ENVELOPE_SCHEMA

#: Offsets that are put in order together; a partition of any length is spread over tasks.
BLOCK = 100_000


def with_place(messages: DataFrame) -> DataFrame:
    """``messages`` with their ``place`` in their topic, counted from 0, and the topic's ``total``.

    A topic's partitions take turns: first the first message of each, then the
    second. The place follows from the number of messages in each partition,
    so no topic is sorted as a whole.
    """
    at = ["topic", "partition", "block"]
    rows = messages.withColumn("block", F.floor(F.col("offset") / BLOCK))
    blocks = rows.groupBy(*at).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = (blocks.groupBy("topic", "partition").agg(F.sum("n").alias("n")).groupBy("topic")
             .agg(F.collect_list(F.struct("partition", "n")).alias("sizes"), F.sum("n").alias("total")))
    order = Window.partitionBy(*at).orderBy("offset")
    turn = rows.withColumn("turn", F.row_number().over(order)).join(blocks.select(*at, before.alias("before")), at)
    turn = turn.withColumn("turn", F.col("turn") - 1 + F.col("before")).join(sizes, "topic")
    # Of each other partition: the messages of earlier turns, and one of this turn if the partition comes first.
    place = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda n, s: n + F.least(
        s["n"], F.col("turn") + F.when(s["partition"] < F.col("partition"), 1).otherwise(0)))
    return turn.select(*messages.columns, place.alias("place"), "total")


@dataclass(frozen=True)
class BoundedBacklog:
    """A backlog laid out by :func:`lay_out`, read one file per micro-batch and topic."""

    path: str

    def read_stream(self, spark: SparkSession, topics) -> DataFrame:
        streams = [spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
                   .parquet(f"{self.path}/topic={t}").withColumn("topic", F.lit(t)) for t in topics]
        return reduce(DataFrame.unionByName, streams)


def lay_out(messages: DataFrame, topics, path: str, limit: int | Callable) -> BoundedBacklog:
    """Write the messages of ``topics`` to ``path``, at most ``limit`` of them in a file.

    ``limit`` is a number, or a function of a topic's total (a column). The files
    get rising modification times, by which a file stream orders them; that
    needs a file system that keeps them, such as HDFS or a local disk.
    """
    spark = messages.sparkSession
    placed = with_place(messages.select(*ENVELOPE_SCHEMA.names).where(F.col("topic").isin(*topics)))
    most = limit(F.col("total")) if callable(limit) else F.lit(limit)
    parts = placed.withColumn("part", F.floor(F.col("place") / most)).select(*ENVELOPE_SCHEMA.names, "part")
    (parts.repartition("topic", "part").sortWithinPartitions("topic", "part", "partition", "offset")
     .write.partitionBy("topic", "part").parquet(path))
    for topic in topics:
        # A topic without messages still needs a folder to read.
        fs.make_folder(spark, f"{path}/topic={topic}")
        names = fs.subfolders(spark, f"{path}/topic={topic}")
        fs.order_files(spark, [f"{path}/topic={topic}/{name}" for name in sorted(names, key=lambda n: int(n.split("=")[1]))])
    return BoundedBacklog(path)
