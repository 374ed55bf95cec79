"""Reporting readings of which some feeds are missing, while the feeds stream in.

A reading is a device and an event time; each of the five feeds sends one
message for it. A message that is sent more than two minutes after its event
time is late and no longer counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..feeds import FEEDS, TOPICS
from ..functions.payloads import payload_text
from ..operators.messages import event_fields
from . import state
from .ingest import _trigger_kwargs, refuse_new_checkpoint

ALLOWED = "INTERVAL 2 MINUTES"
KEY = ["deviceId", "timestamp"]
#: A bit for each feed.
ALL_FEEDS = (1 << len(FEEDS)) - 1


def arrivals(messages: DataFrame) -> DataFrame:
    """The feeds (as bits) that arrived in time for each reading of ``messages``."""
    common = event_fields(payload_text("value"))
    bit = reduce(lambda found, i: found.when(F.col("topic") == FEEDS[i].topic, 1 << i), range(len(FEEDS)), F)
    rows = messages.where(F.col("topic").isin(*TOPICS)).select(
        common["deviceId"].alias("deviceId"), common["timestamp"].alias("timestamp"), F.col("timestamp").alias("sent_at"), bit.alias("feeds"))
    return (rows.where("deviceId IS NOT NULL").where(F.col("sent_at") <= F.col("timestamp") + F.expr(ALLOWED))
            .groupBy(*KEY).agg(F.bit_or("feeds").alias("feeds")))


def _clocks(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("topic").isin(*TOPICS)).groupBy("topic", "partition").agg(F.max("timestamp").alias("sent_at"))


def reading_gaps_stream(spark: SparkSession, transport, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Report each incomplete reading once, when its two minutes are over.

    Each partition of a topic holds its messages by send time. A reading is
    closed when every partition seen so far has passed its two minutes: nothing
    in time can follow. So batch boundaries don't matter. A micro-batch keeps
    the readings still open, and the partitions' clocks, under its own number;
    a batch that runs again starts from the same state and writes the same.
    """
    paths = {name: f"{out}/{name}" for name in ("gaps", "open", "clocks")}
    for path in paths.values():
        refuse_new_checkpoint(spark, path, checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known, clocks = arrivals(batch), _clocks(batch)
        before = {name: state.last_changes(session, paths[name], batch_id) for name in ("open", "clocks")}
        if before["open"] is not None:
            known = known.unionByName(before["open"]).groupBy(*KEY).agg(F.bit_or("feeds").alias("feeds"))
            clocks = clocks.unionByName(before["clocks"]).groupBy("topic", "partition").agg(F.max("sent_at").alias("sent_at"))
        known = known.persist()
        try:
            state.write_changes(clocks, paths["clocks"], batch_id)
            passed = session.read.parquet(f"{paths['clocks']}/{state.BATCH}={batch_id}").agg(F.min("sent_at").alias("passed")).first().passed
            over = F.coalesce(F.col("timestamp") + F.expr(ALLOWED) < F.lit(passed), F.lit(False))
            state.write_changes(known.where(over & (F.col("feeds") != ALL_FEEDS)), paths["gaps"], batch_id)
            state.write_changes(known.where(~over), paths["open"], batch_id)
        finally:
            known.unpersist()

    return (transport.read_stream(spark, list(TOPICS)).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(per_batch).trigger(**_trigger_kwargs(trigger)).start())


def read_gaps(spark: SparkSession, out: str, still_open: bool = False) -> DataFrame:
    """The gaps reported so far; with ``still_open``, also readings whose two minutes aren't over."""
    found = spark.read.parquet(f"{out}/gaps").select(*KEY, "feeds")
    if still_open:
        last = state.last_changes(spark, f"{out}/open", state.next_batch_id(spark, f"{out}/open"))
        found = found.unionByName(last.where(F.col("feeds") != ALL_FEEDS))

    def lacks(i: int) -> Column:
        return F.when(F.col("feeds").bitwiseAND(F.lit(1 << i)) == 0, F.lit(FEEDS[i].name))

    missing = F.array_compact(F.array(*map(lacks, range(len(FEEDS)))))
    return found.select(*KEY, F.bit_count("feeds").cast("int").alias("feeds_present"), missing.alias("missing"))
