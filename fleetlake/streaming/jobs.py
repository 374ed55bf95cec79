"""Streaming jobs over the feed topics beyond plain landing.

Each builder takes a session, a transport and folders to write to, starts a
streaming query and returns it; the caller decides how long it runs (a
``trigger={'availableNow': True}`` run stops once the input is consumed).
Event time carries the two-minute watermark, which bounds the state that the
joins, windows and deduplication keep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..feeds import EMERGENCY, FEEDS, TOPICS, VEHICLE, WEATHER, Feed
from ..functions.payloads import decode, payload_text
from ..functions.timefns import MICROS_PER_SECOND, bucket_of
from ..operators.align import WINDOW_LATEST, prefixed
from ..operators.incidents import latest_status
from ..operators.messages import event_fields
from . import state
from .ingest import WATERMARK_DELAY, _trigger_kwargs, decoded_stream, refuse_new_checkpoint, write_lake

KEY = ["deviceId", "timestamp"]
INCIDENT_REPORT = ["incidentId", "id", "timestamp", "deviceId", "type", "status"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())


def _feed_stream(spark: SparkSession, transport, feed: Feed, event_time: bool = True) -> DataFrame:
    envelopes = transport.read_stream(spark, [feed.topic])
    return decoded_stream(envelopes, feed) if event_time else decode(envelopes.where(F.col("topic") == feed.topic), feed)


def align_exact_stream(spark: SparkSession, transport, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Five-way stream-stream inner join on (deviceId, timestamp), appending
    each rebuilt reading once all five events have arrived. Redelivered events
    are dropped before the join. State is evicted as the watermark passes the
    key's event time."""
    parts = [prefixed(_keyed(_feed_stream(spark, transport, f)).dropDuplicates([*KEY, "id"]), f) for f in FEEDS]
    joined = reduce(lambda a, b: a.join(b, KEY, "inner"), parts)
    return write_lake(joined, out, checkpoint, trigger)


def align_interval_stream(spark: SparkSession, transport, out: str, checkpoint: str, trigger=None,
                          tolerance_seconds: int = 120) -> StreamingQuery:
    """Vehicle events left-joined to weather events of the same device stamped
    within the tolerance; unmatched vehicle events are emitted with NULLs once
    the watermark passes their window. Redelivered events are dropped first. Each weather event is offered to the
    time buckets it can reach, so a busy device's state is spread over tasks."""
    tolerance, width = f"{tolerance_seconds} seconds", tolerance_seconds * MICROS_PER_SECOND
    v = _keyed(_feed_stream(spark, transport, VEHICLE, event_time=False)).select(
        F.col("deviceId"), F.col("id").alias("vehicle_id"), F.col("timestamp").alias("vehicle_timestamp"), "speed",
        bucket_of("timestamp", width).alias("bucket"))
    v = v.withWatermark("vehicle_timestamp", WATERMARK_DELAY).dropDuplicates(["deviceId", "vehicle_timestamp", "vehicle_id"])
    w = _keyed(_feed_stream(spark, transport, WEATHER, event_time=False)).select(
        F.col("deviceId").alias("w_device"), F.col("id").alias("weather_id"),
        F.col("timestamp").alias("weather_timestamp"), "temperature", "weatherCondition")
    w = w.withWatermark("weather_timestamp", WATERMARK_DELAY).dropDuplicates(["w_device", "weather_timestamp", "weather_id"])
    w = w.withColumn("w_bucket", F.explode(F.array(*[bucket_of("weather_timestamp", width) + d for d in (-1, 0, 1)])))
    cond = F.expr(f"""deviceId = w_device AND bucket = w_bucket AND
        weather_timestamp BETWEEN vehicle_timestamp - INTERVAL {tolerance} AND vehicle_timestamp + INTERVAL {tolerance}""")
    joined = v.join(w, cond, "leftOuter").select(
        "deviceId", "vehicle_id", "vehicle_timestamp", "speed", "weather_id", "weather_timestamp",
        "temperature", "weatherCondition",
        ((F.unix_micros("weather_timestamp") - F.unix_micros("vehicle_timestamp")) / 1e6).alias("lag_seconds"))
    return write_lake(joined, out, checkpoint, trigger)


def window_alignment_stream(spark: SparkSession, transport, out: str, checkpoint: str, trigger=None,
                            duration: str = "2 minutes") -> StreamingQuery:
    """Per device and two-minute event-time window: each feed's event count and
    the latest speed, weather condition and status, appended once the
    watermark closes the window."""
    envelopes = transport.read_stream(spark, list(TOPICS))
    parts = []
    for f in FEEDS:
        rows = _keyed(decode(envelopes.where(F.col("topic") == f.topic), f))
        cols = [F.col("deviceId"), F.col("timestamp"), F.col("id"), F.lit(f.name).alias("feed")]
        for name, value in WINDOW_LATEST.items():
            typ = FEEDS[[g.name for g in FEEDS].index(name)].field_type(value)
            latest = (F.struct(F.col("timestamp").alias("ts"), F.col("id"), F.col(value).alias("v")) if name == f.name
                      else F.lit(None).cast(f"struct<ts:timestamp,id:string,v:{typ}>"))
            cols.append(latest.alias(f"last_{value}"))
        parts.append(rows.select(*cols))
    stacked = reduce(lambda a, b: a.unionByName(b), parts).withWatermark("timestamp", WATERMARK_DELAY)
    # A redelivered event counts once.
    stacked = stacked.dropDuplicates(["feed", "deviceId", "timestamp", "id"])
    agg = [F.count_if(F.col("feed") == f.name).alias(f"{f.name}_events") for f in FEEDS]
    agg += [F.max(f"last_{v}")["v"].alias(f"last_{v}") for v in WINDOW_LATEST.values()]
    out_df = (stacked.groupBy("deviceId", F.window("timestamp", duration).alias("w")).agg(*agg)
              .select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[f"{f.name}_events" for f in FEEDS], *[f"last_{v}" for v in WINDOW_LATEST.values()]))
    return write_lake(out_df, out, checkpoint, trigger)


def dedupe_stream(spark: SparkSession, transport, feed: Feed, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Land a feed with redelivered events dropped: an event id that was sent
    again within the watermark is landed once. The watermark follows the send
    time, which every message has, so events without a time are covered too.
    Undecodable messages (no id) pass through."""
    envelopes = transport.read_stream(spark, [feed.topic]).withColumnRenamed("timestamp", "sent_at")
    decoded = decode(envelopes.where(F.col("topic") == feed.topic), feed, keep=("sent_at",)).withWatermark("sent_at", WATERMARK_DELAY)
    keyed = decoded.where(F.col("id").isNotNull()).dropDuplicatesWithinWatermark(["id"])
    rest = decoded.where(F.col("id").isNull())
    return write_lake(keyed.unionByName(rest).drop("sent_at"), out, checkpoint, trigger)


def session_stream(spark: SparkSession, transport, out: str, checkpoint: str, trigger=None,
                   gap: str = "15 minutes") -> StreamingQuery:
    """Driving sessions per vehicle as session windows with a ``gap`` silence,
    appended once the watermark closes them. Redelivered events count once."""
    v = _keyed(_feed_stream(spark, transport, VEHICLE)).dropDuplicates([*KEY, "id"])
    sessions = (v.groupBy("deviceId", F.session_window("timestamp", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("events"), F.avg("speed").alias("avg_speed"),
                     F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"))
                .select("deviceId", "session_start", "session_end", "events", "avg_speed"))
    return write_lake(sessions, out, checkpoint, trigger)


def device_counts_stream(spark: SparkSession, transport, state_path: str, checkpoint: str,
                         trigger=None) -> StreamingQuery:
    """Running messages per (topic, deviceId) and the latest event time, kept in
    the checkpointed state store and upserted into a state table per batch."""
    refuse_new_checkpoint(spark, state_path, checkpoint)
    envelopes = transport.read_stream(spark, list(TOPICS))
    common = event_fields(payload_text("value"))
    rows = envelopes.select("topic", common["deviceId"].alias("deviceId"), common["timestamp"].alias("event_ts"))
    counts = rows.groupBy("topic", "deviceId").agg(F.count(F.lit(1)).alias("messages"),
                                                   F.max("event_ts").alias("last_event_ts"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(state.upsert_sink(state_path, ["topic", "deviceId"])).trigger(**_trigger_kwargs(trigger)).start())


def incident_reports_stream(spark: SparkSession, transport, state_path: str, checkpoint: str,
                            trigger=None) -> StreamingQuery:
    """The reports of every incident, upserted into a state table as they arrive.

    Each report is a row of its own, so an incident may have any number of
    them, and a redelivered one changes nothing. ``incident_state`` reads the
    incidents' latest state from the table.
    """
    refuse_new_checkpoint(spark, state_path, checkpoint)
    reports = _feed_stream(spark, transport, EMERGENCY, event_time=False).where(
        F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & ~F.col("type").eqNullSafe("None")
    ).select(*INCIDENT_REPORT)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        state.upsert_sink(state_path, INCIDENT_REPORT)(batch.distinct(), batch_id)

    return (reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
            .trigger(**_trigger_kwargs(trigger)).start())


def incident_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Every incident's latest report and number of reports, from the table ``incident_reports_stream`` keeps."""
    return latest_status(state.current_state(spark, state_path, INCIDENT_REPORT), with_first_ts=False)


def late_rows_stream(spark: SparkSession, transport, side_path: str, marks_path: str, checkpoint: str,
                     trigger=None, allowed_seconds: int = 120) -> StreamingQuery:
    """Divert messages arriving more than ``allowed_seconds`` behind their
    topic's event-time high mark to a side table, batch by batch.

    Each micro-batch reads the marks that the batch before it left (one row per
    topic, which covers all earlier batches), finds its late messages in arrival order, and records
    its late rows and its new marks under its own batch id, so a replayed
    batch rewrites exactly what it wrote before. Landing in the lake is left
    to the ingest queries, which keep every message.
    """
    from ..operators.messages import late_rows, topic_high_marks

    for path in (side_path, marks_path):
        refuse_new_checkpoint(spark, path, checkpoint)
    envelopes = transport.read_stream(spark, list(TOPICS))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = state.last_changes(batch.sparkSession, marks_path, before_batch=batch_id)
        state.write_changes(late_rows(batch, allowed_seconds, earlier_marks=earlier), side_path, batch_id)
        marks = topic_high_marks(batch)
        if earlier is not None:
            marks = (marks.join(earlier.withColumnRenamed("high_mark", "_earlier"), "topic", "full")
                     .select("topic", F.greatest("high_mark", "_earlier").alias("high_mark")))
        state.write_changes(marks, marks_path, batch_id)

    return (envelopes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
            .trigger(**_trigger_kwargs(trigger)).start())
