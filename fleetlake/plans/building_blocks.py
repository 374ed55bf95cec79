"""Jobs that each run one building block of the pipeline on its own.

They read the message log or a lake table, apply one source, sink or
expression, and return what it produced, read back where it wrote: reading
one topic as a stream, turning payloads into text, decoding and flattening,
encoding events as keyed JSON, publishing to a topic, appending a stream to
the lake under a watermark, and answering SQL over the registered lake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import FEEDS, GPS, VEHICLE, WEATHER
from ..functions.payloads import decode, encode, flatten, parse_payload, payload_text
from ..session import run_folder
from ..sinks import tables
from ..sources.tables import read_feed, read_messages, table_path
from ..sources.transport import ENVELOPE_SCHEMA, FileTransport
from ..streaming.ingest import LakeLayout, decoded_stream, read_lake, watch, with_event_time, write_lake
from .stream_queries import AVAILABLE_NOW, message_log


def payload_to_text(spark: SparkSession, root: str) -> DataFrame:
    """The value of every message read as UTF-8 text; key and broker fields dropped."""
    return read_messages(spark, root).select(payload_text("value").alias("value"))


def source_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle topic read as a stream from its earliest message, landed as
    envelopes and read back: every retained message of that topic only."""
    run = run_folder(spark, "topic-source")
    stream = message_log(root).read_stream(spark, [VEHICLE.topic])
    watch([write_lake(stream, f"{run}/envelopes", f"{run}/checkpoint", AVAILABLE_NOW)])
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{run}/envelopes")


def project_flatten_alias(spark: SparkSession, root: str) -> DataFrame:
    """Weather messages parsed into a struct, flattened and named ``weather``;
    the relation's columns are then addressed through that name."""
    parsed = (read_messages(spark, root).where(F.col("topic") == WEATHER.topic)
              .select(parse_payload(payload_text("value"), WEATHER.schema).alias("data")))
    weather = flatten(parsed, "data", "weather")
    return weather.select(*[F.col(f"weather.{c}") for c in WEATHER.columns])


def encode_json_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the five lake tables as a keyed JSON message (key = event id)."""
    return reduce(DataFrame.unionByName, [read_feed(spark, root, f).select(
        F.lit(f.topic).alias("topic"), F.col("id").alias("key"), encode(f).alias("value")) for f in FEEDS])


def sink_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """The GPS lake table published to its topic keyed by event id, then read
    back from the topic (envelope files offline) as text."""
    transport = FileTransport(f"{run_folder(spark, 'publish-gps')}/topics")
    lake = read_feed(spark, root, GPS)
    transport.publish(lake.select(F.lit(GPS.topic).alias("topic"), F.col("id").alias("key"), encode(GPS).alias("value")))
    return transport.read(spark, [GPS.topic]).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def sink_parquet_append(spark: SparkSession, root: str) -> DataFrame:
    """The decoded vehicle topic appended to a checkpointed lake folder and
    read back through the sink's commit log: one row per message."""
    layout = LakeLayout(run_folder(spark, "append"))
    stream = decoded_stream(message_log(root).read_stream(spark, [VEHICLE.topic]), VEHICLE)
    watch([write_lake(stream, layout.data(VEHICLE), layout.checkpoint(VEHICLE), AVAILABLE_NOW)])
    return read_lake(spark, layout, VEHICLE)


def stream_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The weather topic decoded with a two-minute event-time watermark and
    landed: with no stateful step after it, late, repeated and NULL-time
    events all land."""
    layout = LakeLayout(run_folder(spark, "watermark"))
    envelopes = message_log(root).read_stream(spark, [WEATHER.topic])
    decoded = with_event_time(decode(envelopes.where(F.col("topic") == WEATHER.topic), WEATHER))
    watch([write_lake(decoded, layout.data(WEATHER), layout.checkpoint(WEATHER), AVAILABLE_NOW)])
    return read_lake(spark, layout, WEATHER)


# Spark SQL over the registered lake: the flagship summary per weather condition.
CONDITIONS_SQL = """
WITH v AS (SELECT DISTINCT id, deviceId, `timestamp`, speed FROM {db}.vehicle_feed
           WHERE deviceId IS NOT NULL AND `timestamp` IS NOT NULL),
     w AS (SELECT DISTINCT id, deviceId, `timestamp`, weatherCondition FROM {db}.weather_feed
           WHERE deviceId IS NOT NULL AND `timestamp` IS NOT NULL),
     e AS (SELECT DISTINCT id, deviceId, `timestamp`, type, status FROM {db}.emergency_feed
           WHERE deviceId IS NOT NULL AND `timestamp` IS NOT NULL)
SELECT w.weatherCondition,
       count(*) AS readings,
       count(DISTINCT v.deviceId) AS devices,
       round(CAST(avg(CAST(v.speed AS DECIMAL(28, 9))) AS DOUBLE), 6) AS avg_speed,
       count_if(e.status = 'Active' AND e.type IS NOT NULL AND e.type <> 'None') AS active_incidents
FROM v
JOIN w ON v.deviceId = w.deviceId AND v.`timestamp` = w.`timestamp`
JOIN e ON v.deviceId = e.deviceId AND v.`timestamp` = e.`timestamp`
GROUP BY w.weatherCondition
"""


def lake_sql_insights(spark: SparkSession, root: str) -> DataFrame:
    """The lake's vehicle, weather and emergency tables registered in a
    database, then the flagship question answered in Spark SQL."""
    run = run_folder(spark, "insights")
    db = "fleetlake_insights_" + run.rsplit("-", 1)[-1]
    tables.create_database(spark, db, f"{run}/catalog")
    for feed in ("vehicle_feed", "weather_feed", "emergency_feed"):
        tables.create_external(spark, f"{db}.{feed}", table_path(root, feed))
    return spark.sql(CONDITIONS_SQL.format(db=db))
