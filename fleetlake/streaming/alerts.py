"""Alerts while vehicles are under way.

A vehicle is reported when it is off its assigned route for several readings
in a row. Only its last few readings matter for that, so the stream keeps
those in a state table and nothing else, however long a vehicle drives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..feeds import VEHICLE
from ..functions.geo import route_progress
from ..functions.payloads import decode
from ..functions.timefns import MICROS_PER_HOUR, bucket_of
from ..operators.journeys import positioned, with_route
from ..operators.sequences import bucketed, with_running_count, with_running_max_before
from . import state
from .ingest import _trigger_kwargs, refuse_new_checkpoint

ARRIVAL = ["sent_at", "partition", "offset"]
#: Readings of a device that one task looks through at a time.
BLOCK = 100_000


def _in_event_order(readings: DataFrame) -> DataFrame:
    """Each device's readings in order of arrival, without those that are not
    later than all before them; ``pos`` numbers the rest from 1."""
    # Readings kept from earlier batches have no arrival time and come first.
    hour = F.coalesce(bucket_of("sent_at", MICROS_PER_HOUR), F.lit(-(1 << 40)))
    seen = with_running_max_before(bucketed(readings, ["deviceId"], hour), ["deviceId"], ARRIVAL, "timestamp", "high")
    later = seen.where(F.col("high").isNull() | (F.col("timestamp") > F.col("high"))).drop("high")
    return with_running_count(later.withColumn("one", F.lit(True)), ["deviceId"], ARRIVAL, "one", "pos")


def _nth_in_a_row(readings: DataFrame, off: Column, nth: int, block: int) -> DataFrame:
    """The readings that are the ``nth`` in a row with ``off`` true, and the run so far.

    Devices are looked through in blocks. The last ``nth`` readings of a block
    are shown to the next one too, so no run is missed at a border.
    """
    own = F.floor((F.col("pos") - 1) / block)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("pos") - 1 + nth) / block)))
    shown = readings.withColumn("own", own).withColumn("block", F.explode(blocks))
    w = Window.partitionBy("deviceId", "block").orderBy("pos")
    before = [F.lag(F.struct(off.alias("off"), "timestamp", "off_route"), k).over(w) for k in range(nth + 1)]
    shown = shown.select("*", *[b.alias(f"b{k}") for k, b in enumerate(before)])
    run = [F.col(f"b{k}") for k in range(nth)]
    whole = reduce(Column.__and__, [F.coalesce(b["off"], F.lit(False)) for b in run])
    fresh = ~F.coalesce(F.col(f"b{nth}")["off"], F.lit(False))
    return shown.where((F.col("block") == F.col("own")) & F.col("sent_at").isNotNull() & whole & fresh).select(
        "deviceId", "route_id", run[-1]["timestamp"].alias("started_at"), F.col("timestamp").alias("alerted_at"),
        F.greatest(*[b["off_route"] for b in run]).alias("max_off_route"))


def _recent(readings: DataFrame, n: int) -> DataFrame:
    """Each device's last ``n`` readings as one row."""
    last = readings.groupBy("deviceId").agg(F.max("pos").alias("last"))
    tail = readings.join(last, "deviceId").where(F.col("pos") > F.col("last") - n)
    return tail.groupBy("deviceId").agg(F.array_sort(F.collect_list(F.struct("timestamp", "off_route"))).alias("recent"))


def _kept(earlier: DataFrame, like: DataFrame) -> DataFrame:
    """Readings kept from earlier batches as rows that precede all of this one."""
    rows = earlier.select("deviceId", F.posexplode("recent").alias("at", "r")).select(
        "deviceId", "r.timestamp", "r.off_route", F.col("at").cast("bigint").alias("offset"))
    return rows.join(like.select("deviceId").distinct(), "deviceId", "left_semi")


def route_deviation_stream(spark: SparkSession, transport, devices: DataFrame, routes: DataFrame, out: str, recent: str,
                           checkpoint: str, trigger=None, limit: float = 0.001, nth: int = 3, block: int = BLOCK) -> StreamingQuery:
    """Alert once, at the ``nth`` reading in a row of a vehicle that is more than
    ``limit`` degrees off its route.

    Late and redelivered readings neither extend nor end a run. Alerts go to
    the folder ``out``, one subfolder a batch; ``recent`` holds each device's
    last readings. A batch that is run again writes the same rows.
    """
    for path in (out, recent):
        refuse_new_checkpoint(spark, path, checkpoint)
    envelopes = transport.read_stream(spark, [VEHICLE.topic]).withColumnRenamed("timestamp", "sent_at")
    _, off_route = route_progress()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = decode(batch, VEHICLE, keep=tuple(ARRIVAL)).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        readings = (with_route(positioned(events), devices, routes)
                    .select("deviceId", "route_id", "timestamp", *ARRIVAL, off_route.alias("off_route")).where(F.col("off_route").isNotNull()))
        if state.next_batch_id(session, recent):
            earlier = state.current_state(session, recent, ["deviceId"], before_batch=batch_id)
            readings = readings.unionByName(_kept(earlier, readings), allowMissingColumns=True)
        ordered = _in_event_order(readings).persist()
        try:
            alerts = _nth_in_a_row(ordered, F.col("off_route") > limit, nth, block)
            state.write_changes(alerts, out, batch_id)
            state.upsert_sink(recent, ["deviceId"])(_recent(ordered, nth), batch_id)
        finally:
            ordered.unpersist()

    return (envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
            .trigger(**_trigger_kwargs(trigger)).start())
