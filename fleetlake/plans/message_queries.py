"""Batch jobs over the message log and the producer's send log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from ..functions.geo import coordinates
from ..operators import messages
from ..sources.tables import read_feed, read_messages, read_table


def _decode(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    return messages.decode_feed(read_messages(spark, root), feed)


def feed_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle_data message decoded to the vehicle feed's columns."""
    return _decode(spark, root, VEHICLE)


def feed_gps(spark: SparkSession, root: str) -> DataFrame:
    """Every gps_data message decoded to the GPS feed's columns."""
    return _decode(spark, root, GPS)


def feed_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Every traffic_data message decoded to the traffic feed's columns."""
    return _decode(spark, root, TRAFFIC)


def feed_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every weather_data message decoded to the weather feed's columns."""
    return _decode(spark, root, WEATHER)


def feed_emergency(spark: SparkSession, root: str) -> DataFrame:
    """Every emergency_data message decoded to the emergency feed's columns."""
    return _decode(spark, root, EMERGENCY)


def parse_json_payload(spark: SparkSession, root: str) -> DataFrame:
    """id, deviceId and event time of every feed message, bad input as NULLs."""
    return messages.parse_common(read_messages(spark, root))


def payload_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages per feed topic by decoding fault."""
    return messages.validation_report(read_messages(spark, root))


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Message count, offset range and send-time range per topic and partition."""
    return messages.partition_stats(read_messages(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by more than one message of a topic."""
    return messages.redelivered(read_messages(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages sent more than two minutes after their event time, per topic."""
    return messages.late_arrivals(read_messages(spark, root))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Delivered messages per topic and partition, missing ones per topic."""
    return messages.delivery_audit(read_table(spark, root, "send_log"), read_messages(spark, root))


def delivery_callback_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Producer callbacks checked against what reached the topics."""
    return messages.callback_reconciliation(read_table(spark, root, "send_log"), read_messages(spark, root))


def device_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Latest position and speed per vehicle, over landed and backlog events."""
    cols = ["id", "deviceId", "timestamp", "location", "speed"]
    lake = read_feed(spark, root, VEHICLE).select(*cols)
    backlog = _decode(spark, root, VEHICLE).select(*cols)
    ev = lake.unionByName(backlog).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    last = ev.groupBy("deviceId").agg(F.max(F.struct("timestamp", "id", "location", "speed")).alias("m"))
    lat, lon = coordinates(F.col("m.location"))
    return last.select("deviceId", F.col("m.timestamp").alias("last_ts"), lat.alias("latitude"),
                       lon.alias("longitude"), F.col("m.speed").alias("speed"))


def incident_reports(spark: SparkSession, root: str) -> DataFrame:
    """Emergency reports from the lake and the decoded backlog together."""
    cols = ["id", "deviceId", "incidentId", "type", "timestamp", "status"]
    lake = read_feed(spark, root, EMERGENCY).select(*cols)
    backlog = _decode(spark, root, EMERGENCY).select(*cols)
    return lake.unionByName(backlog)


def device_feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed topic and device: messages, median and largest send delay, late messages."""
    return messages.device_latency(read_messages(spark, root))
