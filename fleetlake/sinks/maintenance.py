"""Lake maintenance: compaction, deduplication and merging the topic backlog.

All of them change a lake table through :mod:`.tables`, so readers switch from
the old version to the new one in a single catalog update.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import Feed
from ..operators.messages import decode_feed
from . import tables

# Rows per output file when compacting; about 128 MB of telemetry rows.
ROWS_PER_FILE = 1_000_000


def compact(spark: SparkSession, table: str, versions_root: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Rewrite ``table`` into few large files without changing its rows.

    The file count comes from the row count (read from Parquet footers), and
    ``coalesce`` merges input splits without a shuffle, so rows, repeats and
    all-NULL rows are carried over unchanged.
    """
    current = spark.table(table)
    rows = current.count()
    files = max(1, math.ceil(rows / rows_per_file))
    return tables.replace_contents(spark, table, current, versions_root, files=files)


def dedupe(df: DataFrame, out_path: str) -> None:
    """Write one row per distinct non-NULL id of a lake table (copies share
    an id, so any one of them serves) to ``out_path``."""
    df.where(F.col("id").isNotNull()).dropDuplicates(["id"]).write.parquet(out_path)


def backlog_candidates(messages: DataFrame, feed: Feed) -> DataFrame:
    """The feed's decoded messages with an id, the first by (partition, offset) per id.

    Messages without an id drop out through the aggregate, not through a filter
    on the id, which would parse each payload a second time.
    """
    event = F.struct("partition", "offset", *[c for c in feed.columns if c != "id"])
    first = (decode_feed(messages, feed).groupBy("id").agg(F.min(F.when(F.col("id").isNotNull(), event)).alias("m"))
             .where(F.col("m").isNotNull()))
    return first.select(*[F.col("id") if c == "id" else F.col(f"m.{c}").alias(c) for c in feed.columns])


def backlog_inserts(messages: DataFrame, feed: Feed, lake: DataFrame) -> DataFrame:
    """The backlog events of the feed whose id the lake table lacks, once each."""
    lake_ids = lake.where(F.col("id").isNotNull()).select("id").distinct()
    return backlog_candidates(messages, feed).join(lake_ids, "id", "left_anti").select(*feed.columns)


def merge_backlog(spark: SparkSession, table: str, messages: DataFrame, feed: Feed, versions_root: str,
                  into: str | None = None) -> dict:
    """Insert backlog events whose id the lake table lacks; keep lake rows as they are.

    Into a landed table (see :mod:`.tables`) only the new rows are written, as
    one new landing; where ``table`` is a view, ``into`` names the landed table
    that takes them. A plain table gets a new version holding its rows plus
    the new ones. Either way readers switch in one catalog operation, and
    running the merge again inserts nothing, since every candidate id is then
    present in the table.
    """
    lake = spark.table(table)
    candidates = decode_feed(messages, feed).count()
    inserts = backlog_inserts(messages, feed, lake)
    lake_rows = lake.count()
    folder = tables.next_version_path(versions_root)
    target = into or table
    if tables.is_landed(spark, target):
        tables.add_landing(spark, target, inserts, folder)
        inserted = spark.read.parquet(folder).count()
    else:
        lake.select(*feed.columns).unionByName(inserts).write.parquet(folder)
        inserted = spark.read.parquet(folder).count() - lake_rows
        tables.swap_location(spark, target, folder)
    spark.sql(f"REFRESH TABLE {target}")
    return {"lake_rows": lake_rows, "inserted": inserted, "skipped": candidates - inserted,
            "rows_after": lake_rows + inserted}
