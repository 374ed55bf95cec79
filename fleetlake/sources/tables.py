"""Reading the telemetry tables.

A *table root* is a folder holding the fleet's tables. Each table is either a
single Parquet file ``<root>/<name>.parquet`` or a folder ``<root>/<name>``
(for example a lake folder written by a streaming sink). Reading a folder goes
through the file sink's commit log when it has one, so uncommitted files of a
running stream are never picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FEEDS, Feed


def table_path(root: str, name: str, layout: str = "file") -> str:
    """Path of table ``name`` below ``root``; ``layout`` is 'file' or 'folder'."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if layout == "file" else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str, layout: str = "file") -> DataFrame:
    """Read one table from a table root."""
    return spark.read.parquet(table_path(root, name, layout))


def read_feed(spark: SparkSession, root: str, feed: Feed, layout: str = "file") -> DataFrame:
    """Read a feed's lake table, with its columns in schema order."""
    return read_table(spark, root, feed.table, layout).select(*feed.columns)


def read_feeds(spark: SparkSession, root: str, layout: str = "file") -> dict[str, DataFrame]:
    """All five lake tables, keyed by feed name."""
    return {f.name: read_feed(spark, root, f, layout) for f in FEEDS}


def read_messages(spark: SparkSession, root: str, layout: str = "file") -> DataFrame:
    """The message log (topic envelopes) as a batch DataFrame."""
    return read_table(spark, root, "feed_messages", layout)


def read_devices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "devices")


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "routes")
