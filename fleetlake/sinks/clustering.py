"""Laying out a lake table so that queries for a place or a time read few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import with_coordinates
from . import tables

#: Parts into which the rows are cut by time, each of these by latitude, and each of those by longitude.
GRID = (3, 5, 5)
RANGES = ("latitude", "longitude", "timestamp")


def _cut(rows: DataFrame, value: str, parts: int) -> DataFrame:
    """Divide each ``box`` into ``parts`` boxes with about as many rows each, by ``value``.

    Rows that equal a border may lie on either side. They are spread over both
    sides, so that a place or time with very many rows fills several boxes.
    """
    shares = [k / parts for k in range(1, parts)]
    borders = rows.groupBy("box").agg(F.percentile_approx(value, shares).alias("borders"))
    below = F.size(F.filter("borders", lambda b: b < F.col(value)))
    upto = F.size(F.filter("borders", lambda b: b <= F.col(value)))
    part = below + F.pmod(F.xxhash64(F.lit(value), "id"), upto - below + 1)
    # One row for each box so far, whatever the size of the table.
    return rows.join(F.broadcast(borders), "box").withColumn("box", (F.col("box") * parts + part).cast("int")).drop("borders")


def cluster(spark: SparkSession, table: str, versions_root: str, grid: tuple[int, int, int] = GRID) -> None:
    """Rewrite ``table`` into a file for each box of time and place, and swap it in whole.

    All rows stay as they are. Those without coordinates or timestamp belong to
    no box and are spread over the files. Choose a finer ``grid`` for larger
    tables: each file is written by one task.
    """
    current = spark.table(table)
    files = grid[0] * grid[1] * grid[2]
    rows = with_coordinates(current.select("*", F.struct("*").alias("row"))).withColumn("box", F.lit(0))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp").isNotNull()
    placed = rows.where(located)
    for value, parts in zip(("timestamp", "latitude", "longitude"), grid):
        placed = _cut(placed, value, parts)
    others = rows.where(~located).withColumn("box", F.pmod(F.xxhash64("id", "timestamp"), F.lit(files)).cast("int"))
    boxes = placed.select("row", "box").unionByName(others.select("row", "box"))
    tables.replace_contents(spark, table, boxes.repartitionById(files, F.col("box")).select("row.*"), versions_root)


def file_ranges(table: DataFrame) -> DataFrame:
    """Per file of ``table``: its rows, and the ranges of place and time of those that have both."""
    rows = with_coordinates(table.select("location", "timestamp", F.col("_metadata.file_path").alias("path")))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp").isNotNull()
    ranges = [f(F.when(located, F.col(c))).alias(f"{name}_{c}") for c in RANGES for name, f in (("min", F.min), ("max", F.max))]
    found = rows.groupBy("path").agg(F.count("*").alias("rows"), *ranges)
    return found.withColumn("file", F.row_number().over(Window.orderBy("path"))).select("file", *found.columns[1:])
