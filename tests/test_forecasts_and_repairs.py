"""Arrival estimates, route alerts across micro-batches, message repair and the hourly overview."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE, WEATHER
from fleetlake.operators import arrivals, repairs
from fleetlake.plans import lake_queries, stream_queries
from fleetlake.sinks import dashboard
from fleetlake.sources.tables import read_devices, read_messages, read_routes
from fleetlake.sources.transport import ENVELOPE_SCHEMA, FileTransport
from fleetlake.streaming import state
from fleetlake.streaming.alerts import route_deviation_stream
from fleetlake.streaming.ingest import watch

from .conftest import data_dir
from .frames import assert_same_rows

UTC = dt.timezone.utc


def test_arrival_estimates_beat_the_mean_by_far(spark):
    found = lake_queries.estimate_arrival_times(spark, str(data_dir() / "sf0.1")).toPandas()
    known = found.dropna(subset=["actual_seconds"])
    error = (known.predicted_seconds - known.actual_seconds).abs().mean()
    assert len(known) >= 1000 and found.predicted_seconds.min() >= 0 and not found.predicted_seconds.isna().any()
    assert error <= 0.5 * (known.actual_seconds - known.actual_seconds.mean()).abs().mean()


def _steady_drive(device, day, minutes, points):
    """Positions made up for the test: a vehicle driving from (0, 0) to (1, 1) at a steady pace."""
    start = dt.datetime(2026, 3, day, tzinfo=UTC)
    return [(f"{device}-{i}", device, start + dt.timedelta(minutes=minutes * i), f"[{i / 4},{i / 4}]") for i in range(points)]


def test_a_steady_drive_is_estimated_exactly_once_its_pace_is_known(spark):
    vehicle = spark.createDataFrame(_steady_drive("old", 3, 10, 5) + _steady_drive("new", 10, 10, 5) + _steady_drive("never", 11, 10, 3),
                                    "id string, deviceId string, timestamp timestamp, location string")
    devices = spark.createDataFrame([("old", 1), ("new", 1), ("never", 1)], "deviceId string, route_id bigint")
    routes = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "route_id bigint, origin_lat double, origin_lon double, dest_lat double, dest_lon double")
    week = dt.datetime(2026, 3, 2, tzinfo=UTC), dt.datetime(2026, 3, 9, tzinfo=UTC)
    found = {r.id: (r.actual_seconds, pytest.approx(r.predicted_seconds))
             for r in arrivals.estimate_arrivals(vehicle, devices, routes, *week).collect()}
    assert found == {**{f"new-{i}": (2400.0 - 600 * i, 2400.0 - 600 * i) for i in range(4)},
                     **{f"never-{i}": (None, 2400.0 - 600 * i) for i in range(3)}}
    unlearnt = arrivals.estimate_arrivals(vehicle.where("deviceId <> 'old'"), devices, routes, *week)
    assert unlearnt.where("predicted_seconds IS NULL").count() == 0


def test_route_alerts_do_not_depend_on_batches_or_blocks(spark, tmp_path):
    root = str(data_dir() / "sf0.01")
    whole = stream_queries.route_deviation_alerts(spark, root).toPandas()
    assert len(whole) > 0
    inbox = str(tmp_path / "inbox")
    log = read_messages(spark, root).where(F.col("topic") == VEHICLE.topic)
    cuts = log.selectExpr("percentile(unix_micros(timestamp), array(0.2, 0.4, 0.41, 0.8, 1))").first()[0]
    low = -1
    for high in cuts:  # each part arrives while the stream is stopped
        at = F.unix_micros("timestamp")
        log.where((at > low) & (at <= high)).coalesce(1).write.mode("append").parquet(inbox)
        low = high
        watch([route_deviation_stream(spark, FileTransport(inbox), read_devices(spark, root), read_routes(spark, root),
                                      str(tmp_path / "alerts"), str(tmp_path / "recent"), str(tmp_path / "checkpoint"),
                                      {"availableNow": True}, block=7)])
    assert_same_rows(spark.read.parquet(str(tmp_path / "alerts")).drop(state.BATCH).toPandas(), whole)


def _messages(spark, feed, *values):
    sent = dt.datetime(2026, 3, 12)
    return spark.createDataFrame([(None, json.dumps(v).encode(), feed.topic, 0, i, sent, 0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)


def test_repair_undoes_misspelt_names_and_numbers_as_text(spark):
    # Faulty messages made up for the test.
    found = repairs.repair(_messages(
        spark, VEHICLE,
        {"ID": "a", "DeviceID": "d", "Timestamp": "2026-03-12T10:00:00", "speed": " 12.5 ", "year": "2020"},
        {"id": "b", "speed": "fast", "year": "2020.5", "make": None, "Make": "x"},
        {"id": "c", "SPEED": 1, "Speed": 2, "TIMESTAMP": 1773360000},
        {"id": "e", "speed": "1e999", "year": "99999999999", "timestamp": "1773360000"}), VEHICLE)
    rows = {r.offset: r for r in found.collect()}
    assert [rows[i].repaired for i in range(4)] == [["id", "deviceId", "timestamp", "speed", "year"], [], ["timestamp"], []]
    assert (rows[0].id, rows[0].deviceId, rows[0].speed, rows[0].year) == ("a", "d", 12.5, 2020)
    times = found.where("offset IN (0, 2)").orderBy("offset").select(F.unix_micros("timestamp")).collect()
    assert [t[0] for t in times] == [1773309600 * 10 ** 6, 1773360000 * 10 ** 6]
    assert (rows[1].make, rows[2].speed) == (None, None)


def test_refresh_replaces_only_touched_hours_and_repeats_change_nothing(spark, tmp_path):
    def weather(*rows):
        return dashboard.measured({WEATHER.name: spark.createDataFrame(
            [(i, dt.datetime(2026, 3, 2, hour, 5, tzinfo=UTC), air) for i, hour, air in rows],
            "id string, timestamp timestamp, airQualityIndex double")}, new=rows[0][0].startswith("n"))

    path, lake, added = str(tmp_path / "hourly"), weather(("a", 1, 10.0), ("a", 1, 10.0), ("b", 2, 20.0)), weather(("n", 2, 40.0), ("n2", 3, None))
    dashboard.build(lake, path)
    dashboard.refresh(lake, added, path)
    assert spark.read.parquet(f"{path}/batch=1").count() == 2
    once = dashboard.read(spark, path).toPandas()
    dashboard.refresh(lake, added, path)
    assert_same_rows(dashboard.read(spark, path).toPandas(), once)
    assert [(a, r) for a, r in once.sort_values("hour")[["avg_air_quality", "refreshed"]].values][:2] == [(10.0, False), (30.0, True)]
