"""Streaming jobs run over the message log until it is consumed.

The message log ``<root>/feed_messages.parquet``, a file or a folder of files,
is read as an envelope-file stream (the offline transport); on a cluster the
same builders take a ``KafkaTransport``. Every run uses ``availableNow``: it
processes what is there in bounded micro-batches, commits, and stops. Results
are read back from what the streams wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, TOPICS, VEHICLE
from ..operators import repairs
from ..session import run_folder
from ..sources.backlog import lay_out
from ..sources.tables import read_devices, read_messages, read_routes, table_path
from ..sources.transport import FileTransport
from ..streaming import alerts, gaps, jobs, state
from ..streaming.ingest import LakeLayout, ingest, landing_summary, read_lake, start_ingest, watch

AVAILABLE_NOW = {"availableNow": True}


def message_log(root: str) -> FileTransport:
    return FileTransport(table_path(root, "feed_messages"))


def ingest_feeds_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """All five feed topics landed in their lake folders; rows per feed."""
    layout = ingest(spark, message_log(root), run_folder(spark, "lake"), FEEDS, AVAILABLE_NOW)
    return landing_summary(spark, layout)


def ingest_bounded_batches(spark: SparkSession, root: str) -> DataFrame:
    """The whole backlog landed in micro-batches of at most a tenth of each topic; rows and batches per feed."""
    run = run_folder(spark, "bounded-ingest")
    backlog = lay_out(read_messages(spark, root), TOPICS, f"{run}/backlog", lambda total: F.ceil(total / 10))
    started = start_ingest(spark, backlog, f"{run}/lake", FEEDS, AVAILABLE_NOW)
    watch(started)
    sizes = [(f.topic, p["numInputRows"]) for f, query in zip(FEEDS, started) for p in query.recentProgress if p["numInputRows"]]
    batches = (spark.createDataFrame(sizes, "feed string, size bigint").groupBy("feed")
               .agg(F.count("*").alias("batches"), F.max("size").alias("largest_batch")))
    return (landing_summary(spark, LakeLayout(f"{run}/lake")).select("feed", "rows").join(batches, "feed", "left")
            .select("feed", "rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("batches", "largest_batch")]))


def ingest_vehicle_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle topic landed in the lake, then events and mean speed per device."""
    layout = ingest(spark, message_log(root), run_folder(spark, "lake"), (VEHICLE,), AVAILABLE_NOW)
    landed = read_lake(spark, layout, VEHICLE)
    return (landed.where(F.col("deviceId").isNotNull()).groupBy("deviceId")
            .agg(F.count(F.lit(1)).alias("events"), F.avg("speed").alias("avg_speed")))


def ingest_quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Messages that do not decode cleanly, diverted while every message lands."""
    layout = ingest(spark, message_log(root), run_folder(spark, "lake"), FEEDS, AVAILABLE_NOW, quarantine=True)
    return spark.read.parquet(layout.quarantine).select("topic", "partition", "offset", "reason")


def repair_quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages with a misspelt field name or a number sent as text, repaired.

    Each feed's repaired rows are written to a table with all its columns; the
    quarantine itself stays as it is, so what cannot be repaired is still there.
    """
    run = run_folder(spark, "repair")
    layout = ingest(spark, message_log(root), f"{run}/lake", FEEDS, AVAILABLE_NOW, quarantine=True)
    quarantined = spark.read.parquet(layout.quarantine).where(F.col("reason").isin(*repairs.REPAIRABLE))
    found = []
    for f in FEEDS:
        repairs.repair(quarantined, f).where(F.size("repaired") > 0).write.parquet(f"{run}/repaired/{f.table}")
        found.append(spark.read.parquet(f"{run}/repaired/{f.table}")
                     .select("topic", "partition", "offset", "id", "deviceId", "timestamp", "repaired"))
    return reduce(DataFrame.unionByName, found)


def route_deviation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles off their assigned route for three readings in a row, alerted once."""
    run = run_folder(spark, "route-deviations")
    watch([alerts.route_deviation_stream(spark, message_log(root), read_devices(spark, root), read_routes(spark, root),
                                         f"{run}/alerts", f"{run}/recent", f"{run}/checkpoint", AVAILABLE_NOW)])
    return spark.read.parquet(f"{run}/alerts").drop(state.BATCH)


def stream_reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Readings that lack some of their five feeds; those still open at the end count as they stand."""
    run = run_folder(spark, "reading-gaps")
    watch([gaps.reading_gaps_stream(spark, message_log(root), f"{run}/readings", f"{run}/checkpoint", AVAILABLE_NOW)])
    return gaps.read_gaps(spark, f"{run}/readings", still_open=True)


def _run(spark: SparkSession, name: str, start) -> str:
    run = run_folder(spark, name)
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    watch([start(out, checkpoint)])
    return out


def stream_align_exact(spark: SparkSession, root: str) -> DataFrame:
    """Readings rebuilt by a five-way stream-stream join, as emitted."""
    out = _run(spark, "stream-align-exact",
               lambda o, c: jobs.align_exact_stream(spark, message_log(root), o, c, AVAILABLE_NOW))
    return spark.read.parquet(out)


def stream_align_interval(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle events with weather within two minutes, from the streams, as emitted."""
    out = _run(spark, "stream-align-interval",
               lambda o, c: jobs.align_interval_stream(spark, message_log(root), o, c, AVAILABLE_NOW))
    return spark.read.parquet(out)


def stream_window_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Two-minute windows per device over all five topics, as closed by the watermark."""
    out = _run(spark, "stream-windows",
               lambda o, c: jobs.window_alignment_stream(spark, message_log(root), o, c, AVAILABLE_NOW))
    return spark.read.parquet(out)


def stream_dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """The events of all five topics, landed with redelivered ones dropped."""
    run = run_folder(spark, "stream-dedupe")
    watch([jobs.dedupe_stream(spark, message_log(root), f, f"{run}/{f.table}", f"{run}/checkpoints/{f.table}", AVAILABLE_NOW) for f in FEEDS])
    landed = [spark.read.schema(f.schema).parquet(f"{run}/{f.table}").select(F.lit(f.name).alias("feed"), "id", "deviceId", "timestamp") for f in FEEDS]
    return reduce(DataFrame.unionByName, landed)


def stream_journey_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session windows per vehicle with a fifteen-minute gap, as closed by the watermark."""
    out = _run(spark, "stream-sessions",
               lambda o, c: jobs.session_stream(spark, message_log(root), o, c, AVAILABLE_NOW))
    return spark.read.parquet(out)


def stream_device_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the running message counts per topic and device."""
    out = _run(spark, "stream-device-counts",
               lambda o, c: jobs.device_counts_stream(spark, message_log(root), o, c, AVAILABLE_NOW))
    return state.current_state(spark, out, ["topic", "deviceId"]).select(
        "topic", "deviceId", "messages", "last_event_ts")


def stream_incident_state(spark: SparkSession, root: str) -> DataFrame:
    """Final state of every incident maintained from the emergency topic stream."""
    out = _run(spark, "stream-incidents",
               lambda o, c: jobs.incident_reports_stream(spark, message_log(root), o, c, AVAILABLE_NOW))
    return jobs.incident_state(spark, out).select(
        "incidentId", "deviceId", "type", "status", "last_ts", "reports")


def stream_late_rows_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Messages far behind their topic's high mark, diverted to a side table
    while every message lands in the lake."""
    run = run_folder(spark, "late-rows")
    transport = message_log(root)
    queries = start_ingest(spark, transport, f"{run}/lake", FEEDS, AVAILABLE_NOW)
    queries.append(jobs.late_rows_stream(spark, transport, f"{run}/late_rows", f"{run}/marks",
                                         f"{run}/checkpoints/late_rows", AVAILABLE_NOW))
    watch(queries)
    return spark.read.parquet(f"{run}/late_rows").select(
        "topic", "partition", "offset", "event_ts", "high_mark", "lateness_seconds")
