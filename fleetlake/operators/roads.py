"""Fastest ways through the network of traffic cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import MICROS_PER_SECOND


def fastest_paths(sections: DataFrame, folder: str) -> DataFrame:
    """The fastest path between every two cameras that a series of ``sections`` connects.

    ``sections`` lead from ``from_camera`` to ``to_camera`` in ``p50_seconds``.
    Returns both cameras, ``seconds`` and ``path``, the cameras on the way.

    In each round, the paths that the round before found or made faster grow by
    one section, and the fastest of each pair stays; it ends when no path gets
    faster. Each round is a table below ``folder``, so a lost executor repeats
    one round at most. Times are whole microseconds, so sums are exact.
    """
    spark = sections.sparkSession
    micros = F.round(F.col("p50_seconds") * MICROS_PER_SECOND).cast("bigint")
    sections.where("from_camera <> to_camera").select("from_camera", "to_camera", micros.alias("micros")).write.parquet(f"{folder}/sections")
    steps = spark.read.parquet(f"{folder}/sections")
    onward = steps.select(F.col("from_camera").alias("via"), F.col("to_camera").alias("next"), F.col("micros").alias("more"))
    best, n = steps.select("*", F.lit(True).alias("faster"), F.array("from_camera", "to_camera").alias("path")), 0
    while True:
        best.write.parquet(f"{folder}/round-{n}")
        known = spark.read.schema(best.schema).parquet(f"{folder}/round-{n}")
        faster = known.where("faster")
        if faster.isEmpty():
            return known.select("from_camera", "to_camera", (F.col("micros") / MICROS_PER_SECOND).alias("seconds"), "path")
        longer = faster.join(onward, F.col("to_camera") == F.col("via")).where("from_camera <> next").select(
            "from_camera", F.col("next").alias("to_camera"), (F.col("micros") + F.col("more")).alias("micros"),
            "faster", F.concat("path", F.array("next")).alias("path"))
        # Of equally fast paths the known one comes first, so that it doesn't count as faster.
        best = (known.withColumn("faster", F.lit(False)).unionByName(longer).groupBy("from_camera", "to_camera")
                .agg(F.min(F.struct("micros", "faster", "path")).alias("least")).select("from_camera", "to_camera", "least.*"))
        n += 1
