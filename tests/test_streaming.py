"""Streaming ingest and stateful streams: exactly-once landing, restarts,
refusals, failure propagation, and agreement with the batch computations."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.operators import incidents
from fleetlake.operators.messages import decode_feed, parse_common
from fleetlake.plans import message_queries, stream_queries
from fleetlake.sources import fs
from fleetlake.sources.tables import read_messages
from fleetlake.sources.transport import ENVELOPE_SCHEMA, FileTransport
from fleetlake.streaming.ingest import LakeLayout, ingest, landing_summary, read_lake, watch, write_lake

from .conftest import data_dir
from .frames import assert_same_rows

ONCE = {"availableNow": True}


def _message(topic, key, value, offset, sent):
    return (key.encode() if key else None, value.encode() if value is not None else None, topic, 0, offset, sent, 0)


def _vehicle_json(i, ts):
    return json.dumps({"id": f"v-{i}", "deviceId": "dev-1", "timestamp": ts, "location": [51.5, -0.1],
                       "speed": 10.0 + i, "direction": "N", "make": "m", "model": "x", "year": 2020,
                       "fuelType": "Petrol"})


def _write(spark, rows, folder):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_lands_every_message_exactly_once(spark, tmp_path):
    inbox, lake = str(tmp_path / "inbox"), str(tmp_path / "lake")
    sent = dt.datetime(2026, 3, 2, 12)
    # Messages made up for the test: a repeat, a late event, an undecodable value.
    first = [_message("vehicle_data", f"v-{i}", _vehicle_json(i, f"2026-03-02T10:0{i}:00"), i, sent) for i in range(3)]
    second = [_message("vehicle_data", "v-1", _vehicle_json(1, "2026-03-02T10:01:00"), 3, sent),
              _message("vehicle_data", "v-9", _vehicle_json(9, "2026-03-01T00:00:00"), 4, sent),
              _message("vehicle_data", None, "{truncated", 5, sent)]
    transport = FileTransport(inbox)
    _write(spark, first, inbox)
    ingest(spark, transport, lake, (VEHICLE,), ONCE)
    _write(spark, second, inbox)
    ingest(spark, transport, lake, (VEHICLE,), ONCE)
    ingest(spark, transport, lake, (VEHICLE,), ONCE)
    landed = read_lake(spark, LakeLayout(lake), VEHICLE)
    assert landed.count() == 6
    assert landed.where(F.col("id") == "v-1").count() == 2
    assert landed.where(F.col("id").isNull()).count() == 1
    assert landed.where(F.col("id") == "v-9").count() == 1


def test_fresh_checkpoint_over_landed_folder_is_refused(spark, tmp_path):
    inbox, lake = str(tmp_path / "inbox"), str(tmp_path / "lake")
    _write(spark, [_message("vehicle_data", "v-0", _vehicle_json(0, "2026-03-02T10:00:00"), 0,
                            dt.datetime(2026, 3, 2))], inbox)
    ingest(spark, FileTransport(inbox), lake, (VEHICLE,), ONCE)
    layout = LakeLayout(lake)
    stream = FileTransport(inbox).read_stream(spark, [VEHICLE.topic])
    with pytest.raises(ValueError):
        write_lake(stream, layout.data(VEHICLE), str(tmp_path / "new-checkpoint"), ONCE)


def test_a_failing_feed_stops_the_job_and_is_raised(spark, tmp_path):
    good, bad, lake = str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "lake")
    _write(spark, [_message("vehicle_data", "v-0", _vehicle_json(0, "2026-03-02T10:00:00"), 0,
                            dt.datetime(2026, 3, 2))], good)
    # A file whose columns contradict the envelope schema, made up to break one feed.
    spark.createDataFrame([(1, 2)], "value int, topic int").write.parquet(bad)

    class Mixed:
        def read_stream(self, session, topics):
            path = bad if topics == ["gps_data"] else good
            return FileTransport(path).read_stream(session, topics)

    with pytest.raises(Exception):
        ingest(spark, Mixed(), lake, FEEDS, ONCE)


def test_ingest_lands_every_message_of_the_log(spark):
    root = str(data_dir() / "sf0.001")
    summary = {r.feed: r for r in stream_queries.ingest_feeds_to_lake(spark, root).collect()}
    messages = read_messages(spark, root)
    for f in FEEDS:
        decoded = decode_feed(messages, f)
        assert summary[f.topic].rows == decoded.count()
        assert summary[f.topic].distinct_ids == decoded.select("id").where("id IS NOT NULL").distinct().count()


def test_streamed_device_counts_equal_the_batch_aggregate(spark):
    root = str(data_dir() / "odd")
    streamed = stream_queries.stream_device_event_counts(spark, root).toPandas()
    batch = (parse_common(read_messages(spark, root)).groupBy("topic", "deviceId")
             .agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_event_ts"))).toPandas()
    assert_same_rows(streamed, batch)


def test_streamed_incident_state_equals_the_batch_state(spark):
    root = str(data_dir() / "odd")
    streamed = stream_queries.stream_incident_state(spark, root).toPandas()
    reports = message_queries._decode(spark, root, message_queries.EMERGENCY)
    batch = incidents.latest_status(reports, with_first_ts=False).toPandas()
    assert_same_rows(streamed, batch)


def test_dedupe_stream_lands_each_event_id_once(spark):
    root = str(data_dir() / "odd")
    landed = stream_queries.stream_dedupe_messages(spark, root)
    keyed = landed.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    assert keyed.count() == keyed.select("id").distinct().count()


def test_quarantine_keeps_raw_bytes_and_lake_gets_everything(spark):
    root = str(data_dir() / "sf0.001")
    lake = f"{spark.conf.get('spark.checkpoint.dir')}/q-{uuid.uuid4().hex[:8]}"
    layout = ingest(spark, stream_queries.message_log(root), lake, FEEDS, ONCE, quarantine=True)
    quarantine = spark.read.parquet(layout.quarantine)
    assert {"key", "value", "reason"} <= set(quarantine.columns)
    assert landing_summary(spark, layout).agg(F.sum("rows")).first()[0] == \
        read_messages(spark, root).where(F.col("topic").isin(*[f.topic for f in FEEDS])).count()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_late_rows_stream_equals_the_batch_scan(spark, table_set):
    from fleetlake.operators.messages import late_rows

    root = str(data_dir() / table_set)
    streamed = stream_queries.stream_late_rows_side_output(spark, root).toPandas()
    batch = late_rows(read_messages(spark, root)).toPandas()
    assert_same_rows(streamed, batch)


def test_late_rows_carry_high_marks_across_batches(spark, tmp_path):
    from fleetlake.operators.messages import late_rows
    from fleetlake.streaming import jobs

    root = str(data_dir() / "odd")
    messages = read_messages(spark, root)
    cut = messages.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    inbox = str(tmp_path / "inbox")
    paths = [str(tmp_path / p) for p in ("late", "marks", "checkpoint")]
    for part in (messages.where(F.unix_micros("timestamp") < cut), messages.where(F.unix_micros("timestamp") >= cut)):
        part.write.mode("append").parquet(inbox)
        watch([jobs.late_rows_stream(spark, FileTransport(inbox), *paths, ONCE)])
    streamed = spark.read.parquet(paths[0]).drop("batch").toPandas()
    assert_same_rows(streamed, late_rows(messages).toPandas())


def test_late_events_land_but_closed_windows_stay_closed(spark, tmp_path):
    from fleetlake.streaming import jobs

    inbox, lake = str(tmp_path / "inbox"), str(tmp_path / "lake")
    windows, window_checkpoint = str(tmp_path / "windows"), str(tmp_path / "windows-checkpoint")
    transport = FileTransport(inbox)
    sent = dt.datetime(2026, 3, 2, 12)
    # Events made up for the test, offered in four runs; d arrives after its window closed, c twice but counts once.
    runs = [[("a", "10:00:00"), ("b", "10:01:00")], [("c", "10:10:00")],
            [("d", "10:00:30"), ("e", "10:09:00"), ("c", "10:10:00")], [("z", "11:00:00")]]
    expected_lake = [2, 3, 6, 7]
    expected_windows = [set(), {("10:00", 2)}, {("10:00", 2)}, {("10:00", 2), ("10:08", 1), ("10:10", 1)}]
    offset = 0
    for events, lake_rows, closed in zip(runs, expected_lake, expected_windows):
        rows = []
        for key, clock in events:
            payload = json.loads(_vehicle_json(0, f"2026-03-02T{clock}"))
            payload["id"] = key
            rows.append(_message("vehicle_data", key, json.dumps(payload), offset, sent))
            offset += 1
        _write(spark, rows, inbox)
        ingest(spark, transport, lake, (VEHICLE,), ONCE)
        watch([jobs.window_alignment_stream(spark, transport, windows, window_checkpoint, ONCE)])
        assert read_lake(spark, LakeLayout(lake), VEHICLE).count() == lake_rows
        emitted = spark.read.parquet(windows).collect() if fs.has_data(spark, windows) else []
        assert {(r.window_start.strftime("%H:%M"), r.vehicle_events) for r in emitted} == closed


def test_interval_stream_matches_the_batch_join_once_closed(spark, tmp_path):
    from fleetlake.feeds import WEATHER
    from fleetlake.operators.align import align_within
    from fleetlake.streaming import jobs

    def weather_json(key, clock):
        return json.dumps({"id": key, "deviceId": "dev-1", "location": "[51.5,-0.1]", "timestamp": clock,
                           "temperature": 4.5, "weatherCondition": "Rain", "precipitation": 1.0,
                           "windSpeed": 3.0, "humidity": 80, "airQualityIndex": 12.0})

    def vehicle_json(key, clock):
        payload = json.loads(_vehicle_json(0, clock))
        payload["id"] = key
        return json.dumps(payload)

    sent = dt.datetime(2026, 3, 2, 12)
    # Events made up for the test: v1 has weather on both bounds, v2 has none, v3 one just outside;
    # the sentinels on both topics move the watermark past every window.
    vehicle = [("v1", "2026-03-02T10:00:00"), ("v2", "2026-03-02T10:30:00"), ("v3", "2026-03-02T11:00:00"),
               ("v-sentinel", "2026-03-03T00:00:00")]
    weather = [("w1", "2026-03-02T09:58:00"), ("w2", "2026-03-02T10:02:00"), ("w3", "2026-03-02T11:02:00.000001"),
               ("w-sentinel", "2026-03-03T00:00:00")]
    rows = [_message("vehicle_data", k, vehicle_json(k, c), i, sent) for i, (k, c) in enumerate(vehicle)]
    rows += [_message("weather_data", k, weather_json(k, c), i, sent) for i, (k, c) in enumerate(weather)]
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    _write(spark, rows, inbox)
    transport = FileTransport(inbox)
    watch([jobs.align_interval_stream(spark, transport, out, str(tmp_path / "checkpoint"), ONCE)])
    streamed = spark.read.parquet(out).where(~F.col("vehicle_id").contains("sentinel"))
    envelopes = transport.read(spark, ["vehicle_data", "weather_data"])
    batch = align_within(decode_feed(envelopes, VEHICLE), decode_feed(envelopes, WEATHER).drop("partition", "offset")
                         .where(~F.col("id").contains("sentinel")))
    batch = batch.where(~F.col("vehicle_id").contains("sentinel"))
    assert_same_rows(streamed.toPandas(), batch.toPandas())
    assert {r.vehicle_id: r.weather_id for r in streamed.where("vehicle_id <> 'v1'").collect()} == {"v2": None, "v3": None}
