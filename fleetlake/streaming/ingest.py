"""Streaming ingest: feed topics into an append-only, checkpointed Parquet lake.

One streaming query per feed, all started from the feed registry by one call.
Each query decodes its topic against the feed's schema, declares event time
with a two-minute watermark and appends every message to the feed's lake
folder. No stateful operator follows, so the watermark drops nothing here:
late, repeated and undecodable messages all land. The file sink's commit log
and the per-feed checkpoint make a restart lose and repeat nothing.

Lake layout below a lake root::

    <root>/data/<feed table>         one Parquet folder per feed
    <root>/checkpoints/<feed table>  one checkpoint per feed
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..feeds import FEEDS, TOPICS, Feed
from ..functions.payloads import decode
from ..operators.messages import classified
from ..sources import fs

WATERMARK_DELAY = "2 minutes"


@dataclass(frozen=True)
class LakeLayout:
    root: str

    def data(self, feed: Feed) -> str:
        return f"{self.root}/data/{feed.table}"

    def checkpoint(self, feed: Feed) -> str:
        return f"{self.root}/checkpoints/{feed.table}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/quarantine"


def with_event_time(df: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare ``timestamp`` as event time with the given lateness allowance."""
    return df.withWatermark("timestamp", delay)


def decoded_stream(envelopes: DataFrame, feed: Feed, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The feed's messages decoded to its columns, with event time declared."""
    return with_event_time(decode(envelopes.where(F.col("topic") == feed.topic), feed), delay)


def _trigger_kwargs(trigger):
    if trigger is None:
        return {}
    if isinstance(trigger, dict):
        return trigger
    return {"processingTime": trigger}


def refuse_new_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Raise if ``path`` holds data that ``checkpoint`` knows nothing of.

    A fresh checkpoint counts its batches from 0 again, so it would skip or
    replace batches that the folder already has.
    """
    if not fs.has_data(spark, f"{checkpoint}/offsets") and fs.has_data(spark, path):
        raise ValueError(f"{path} already holds data but checkpoint {checkpoint} is new; "
                         "resume with the folder's own checkpoint or land into an empty folder")


def write_lake(df: DataFrame, path: str, checkpoint: str, trigger=None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder under the folder's own checkpoint."""
    refuse_new_checkpoint(df.sparkSession, path, checkpoint)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**_trigger_kwargs(trigger)).start()


def _quarantine_batch(path: str):
    """A ``foreachBatch`` function writing a micro-batch's faulty messages.

    The batch is classified once and kept in memory while its faulty rows are
    selected: filtering the classification directly would let the optimizer
    push the filter below it and repeat the parsing inside the filter. Each
    batch writes its own folder, so a replayed batch rewrites the same rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = classified(batch).persist()
        try:
            (kept.where(F.col("reason").isNotNull())
             .select("topic", "partition", "offset", "reason", "key", "value")
             .write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}"))
        finally:
            kept.unpersist()
    return write


def start_ingest(spark: SparkSession, transport, lake_root: str, feeds: tuple[Feed, ...] = FEEDS,
                 trigger=None, quarantine: bool = False) -> list[StreamingQuery]:
    """Start one landing query per feed (and optionally a quarantine query)."""
    layout = LakeLayout(lake_root)
    queries = []
    try:
        for f in feeds:
            envelopes = transport.read_stream(spark, [f.topic])
            queries.append(write_lake(decoded_stream(envelopes, f), layout.data(f), layout.checkpoint(f), trigger))
        if quarantine:
            refuse_new_checkpoint(spark, layout.quarantine, layout.quarantine_checkpoint)
            envelopes = transport.read_stream(spark, [f.topic for f in feeds])
            queries.append(envelopes.writeStream.option("checkpointLocation", layout.quarantine_checkpoint)
                           .foreachBatch(_quarantine_batch(layout.quarantine))
                           .trigger(**_trigger_kwargs(trigger)).start())
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def watch(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for every query to finish; the first failure stops the rest and is raised."""
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    err = q.exception()
                    if err is not None:
                        raise err
                    pending.remove(q)
            if pending:
                time.sleep(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def ingest(spark: SparkSession, transport, lake_root: str, feeds: tuple[Feed, ...] = FEEDS,
           trigger=None, quarantine: bool = False) -> LakeLayout:
    """Land the feeds and wait for all of them; with ``trigger={'availableNow':
    True}`` every query stops once it has consumed what is there."""
    watch(start_ingest(spark, transport, lake_root, feeds, trigger, quarantine))
    return LakeLayout(lake_root)


def read_lake(spark: SparkSession, layout: LakeLayout, feed: Feed) -> DataFrame:
    """A feed's lake folder, read through the sink's commit log."""
    return spark.read.schema(feed.schema).parquet(layout.data(feed))


def landing_summary(spark: SparkSession, layout: LakeLayout, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Per feed topic: rows landed, distinct non-NULL ids, rows NULL in every column."""
    parts = []
    for f in feeds:
        df = read_lake(spark, layout, f)
        all_null = F.lit(True)
        for c in f.columns:
            all_null = all_null & F.col(c).isNull()
        parts.append(df.agg(F.lit(f.topic).alias("feed"), F.count(F.lit(1)).alias("rows"),
                            F.countDistinct("id").alias("distinct_ids"), F.count_if(all_null).alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ALL_TOPICS = TOPICS
