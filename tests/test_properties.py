"""Properties: encoding round trips through alignment, results do not depend
on how the input is partitioned, and plans stay JVM-side."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.functions.payloads import decode
from fleetlake.operators import align, journeys, quality
from fleetlake.operators.readings import fan_out
from fleetlake.sources.tables import read_feeds, read_messages
from fleetlake.sources.transport import FileTransport
from fleetlake.streaming.ingest import decoded_stream

from .conftest import data_dir
from .frames import assert_same_rows

READING_SCHEMA = (
    "readingId long, deviceId string, timestamp timestamp, latitude double, longitude double, speed double, "
    "gpsSpeed double, direction string, make string, model string, year int, fuelType string, "
    "vehicleType string, cameraId string, snapshot string, temperature double, weatherCondition string, "
    "precipitation double, windSpeed double, humidity int, airQualityIndex double, incidentId string, "
    "type string, status string, description string")


def _readings(spark):
    # Readings made up for the test: two devices, NULL fields, odd text and a missing vehicle type.
    base = dt.datetime(2026, 3, 2, 8, 0, 0, 250)
    rows = []
    for i in range(40):
        dev = "dev-a" if i % 3 else "dev-b"
        rows.append((i, dev, base + dt.timedelta(seconds=37 * i), 51.5 + i / 1000, -0.12 - i / 997,
                     None if i == 5 else 10.0 + i, 3.25 * i, "North-East", "make-1", "model-2", 2021, "Hybrid",
                     None if i % 4 else "commercial", f"cam-{i % 3}", None if i % 2 else "aGVsbG8=",
                     -4.5 + i, ["Sunny", "Rain", " snow ", None][i % 4], 0.1 * i, 12.5, i % 101, 42.0 + i,
                     f"inc-{i // 4}", ["Fire", "None", "Medical"][i % 3], "Active" if i % 2 else "Resolved",
                     "line\nbreak é" if i == 7 else f"incident {i}"))
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_fan_out_then_alignment_restores_the_readings(spark):
    readings = _readings(spark)
    messages = fan_out(readings).select(F.col("value").cast("binary").alias("value"), "topic")
    feeds = {f.name: decode(messages.where(F.col("topic") == f.topic), f) for f in FEEDS}
    wide = align.align_exact(feeds)
    got = wide.select(
        F.regexp_extract("vehicle_id", r"(\d+)$", 1).cast("long").alias("readingId"), "deviceId", "timestamp",
        F.get(F.from_json("vehicle_location", "array<double>"), 0).alias("latitude"),
        F.get(F.from_json("vehicle_location", "array<double>"), 1).alias("longitude"),
        F.col("vehicle_speed").alias("speed"), F.col("gps_speed").alias("gpsSpeed"),
        F.col("vehicle_direction").alias("direction"), F.col("vehicle_make").alias("make"),
        F.col("vehicle_model").alias("model"), F.col("vehicle_year").alias("year"),
        F.col("vehicle_fuelType").alias("fuelType"), F.col("gps_vehicleType").alias("vehicleType"),
        F.col("traffic_cameraId").alias("cameraId"), F.col("traffic_snapshot").alias("snapshot"),
        F.col("weather_temperature").alias("temperature"), F.col("weather_weatherCondition").alias("weatherCondition"),
        F.col("weather_precipitation").alias("precipitation"), F.col("weather_windSpeed").alias("windSpeed"),
        F.col("weather_humidity").alias("humidity"), F.col("weather_airQualityIndex").alias("airQualityIndex"),
        F.col("emergency_incidentId").alias("incidentId"), F.col("emergency_type").alias("type"),
        F.col("emergency_status").alias("status"), F.col("emergency_description").alias("description"))
    expected = readings.withColumn("vehicleType", F.coalesce("vehicleType", F.lit("private")))
    assert_same_rows(got.toPandas(), expected.toPandas())


@pytest.mark.parametrize("table_set", ["odd"])
def test_results_do_not_depend_on_partitioning(spark, table_set):
    root = str(data_dir() / table_set)
    feeds = read_feeds(spark, root)
    shuffled = {k: v.repartition(7).orderBy(F.rand(3)).repartition(5) for k, v in feeds.items()}
    for build in (lambda f: journeys.sessions(f["vehicle"]), lambda f: journeys.camera_passages(f["traffic"]),
                  lambda f: align.align_windows(f), lambda f: quality.reading_completeness(f),
                  lambda f: journeys.distance_travelled(f["vehicle"])):
        assert_same_rows(build(shuffled).toPandas(), build(feeds).toPandas())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_plan_has_no_shuffle_and_no_python(spark):
    root = str(data_dir() / "sf0.001")
    stream = FileTransport(root, glob="feed_messages.parquet").read_stream(spark, [VEHICLE.topic])
    plan = decoded_stream(stream, VEHICLE)._jdf.queryExecution().analyzed().toString()
    assert "Python" not in plan
    batch = decode(read_messages(spark, root).where(F.col("topic") == VEHICLE.topic), VEHICLE)
    executed = _plan(batch)
    assert "Exchange" not in executed and "Python" not in executed


def test_alignment_reads_only_needed_columns(spark):
    root = str(data_dir() / "sf0.001")
    plan = _plan(align.conditions_summary(*[read_feeds(spark, root)[n] for n in ("vehicle", "weather", "emergency")]))
    assert "Python" not in plan
    assert "snapshot" not in plan and "description" not in plan and "location" not in plan
    assert "PushedFilters: [IsNotNull(deviceId), IsNotNull(timestamp)]" in plan
