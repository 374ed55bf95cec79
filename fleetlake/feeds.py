"""The feed registry: one entry per sensor feed.

A feed is a value (short name, topic, lake table, schema), so every job that
handles "the five feeds" iterates this registry instead of naming feeds one by
one. Adding a sixth feed means adding one entry here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class Feed:
    """One sensor feed: its short name, topic, lake table and event schema."""

    name: str
    topic: str
    table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def field_type(self, column: str) -> str:
        return self.schema[column].dataType.simpleString()


# The five event schemas, in column order. Every field is nullable.
VEHICLE = Feed(
    "vehicle",
    "vehicle_data",
    "vehicle_feed",
    _schema(
        ("id", StringType()),
        ("deviceId", StringType()),
        ("timestamp", TimestampType()),
        ("location", StringType()),
        ("speed", DoubleType()),
        ("direction", StringType()),
        ("make", StringType()),
        ("model", StringType()),
        ("year", IntegerType()),
        ("fuelType", StringType()),
    ),
)

GPS = Feed(
    "gps",
    "gps_data",
    "gps_feed",
    _schema(
        ("id", StringType()),
        ("deviceId", StringType()),
        ("timestamp", TimestampType()),
        ("speed", DoubleType()),
        ("direction", StringType()),
        ("vehicleType", StringType()),
    ),
)

TRAFFIC = Feed(
    "traffic",
    "traffic_data",
    "traffic_feed",
    _schema(
        ("id", StringType()),
        ("deviceId", StringType()),
        ("cameraId", StringType()),
        ("location", StringType()),
        ("timestamp", TimestampType()),
        ("snapshot", StringType()),
    ),
)

WEATHER = Feed(
    "weather",
    "weather_data",
    "weather_feed",
    _schema(
        ("id", StringType()),
        ("deviceId", StringType()),
        ("location", StringType()),
        ("timestamp", TimestampType()),
        ("temperature", DoubleType()),
        ("weatherCondition", StringType()),
        ("precipitation", DoubleType()),
        ("windSpeed", DoubleType()),
        ("humidity", IntegerType()),
        ("airQualityIndex", DoubleType()),
    ),
)

EMERGENCY = Feed(
    "emergency",
    "emergency_data",
    "emergency_feed",
    _schema(
        ("id", StringType()),
        ("deviceId", StringType()),
        ("incidentId", StringType()),
        ("type", StringType()),
        ("timestamp", TimestampType()),
        ("location", StringType()),
        ("status", StringType()),
        ("description", StringType()),
    ),
)

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)

BY_NAME = {f.name: f for f in FEEDS}
BY_TOPIC = {f.topic: f for f in FEEDS}
TOPICS = tuple(f.topic for f in FEEDS)

# Fields every feed shares; enough to key and time any event.
COMMON_SCHEMA = _schema(
    ("id", StringType()),
    ("deviceId", StringType()),
    ("timestamp", TimestampType()),
)

# Columns of a message envelope, as a topic reader delivers them.
ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def feed(name_or_topic: str) -> Feed:
    """Look a feed up by short name, topic or lake table name."""
    for f in FEEDS:
        if name_or_topic in (f.name, f.topic, f.table):
            return f
    raise KeyError(f"unknown feed {name_or_topic!r}")
