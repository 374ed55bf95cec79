"""Reports without reference SQL, checked against brute force or their error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from fleetlake.feeds import FEEDS
from fleetlake.operators import messages
from fleetlake.plans import lake_jobs, lake_queries, message_queries
from fleetlake.sources.transport import ENVELOPE_SCHEMA

from . import brute_force_decoder as ref
from .conftest import data_dir, table_sets


def _messages(table_set):
    return pq.read_table(data_dir() / table_set / "feed_messages.parquet").to_pylist()


def _event_ts(m):
    return ref.decode(m["value"], [("timestamp", "timestamp")])[0]


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("table_set", table_sets())
def test_late_rows_match_a_sequential_scan(spark, table_set):
    got = {(r.topic, r.partition, r.offset): r for r in
           lake_jobs.late_rows_side_table(spark, str(data_dir() / table_set)).collect()}
    expected = {}
    topics = {f.topic for f in FEEDS}
    msgs = sorted((m for m in _messages(table_set) if m["topic"] in topics),
                  key=lambda m: (m["topic"], _utc(m["timestamp"]), m["partition"], m["offset"]))
    high = {}
    for m in msgs:
        ts, mark = _event_ts(m), high.get(m["topic"])
        if ts is not None and mark is not None and ts < mark - dt.timedelta(minutes=2):
            expected[(m["topic"], m["partition"], m["offset"])] = (ts, mark)
        if ts is not None:
            high[m["topic"]] = ts if mark is None else max(mark, ts)
    assert set(got) == set(expected)
    for k, (ts, mark) in expected.items():
        assert got[k].event_ts == ts and got[k].high_mark == mark
        assert math.isclose(got[k].lateness_seconds, (mark - ts).total_seconds())


@pytest.mark.parametrize("table_set", table_sets())
def test_late_arrival_report_matches_brute_force(spark, table_set):
    got = {r.topic: r for r in message_queries.late_arrival_report(spark, str(data_dir() / table_set)).collect()}
    by_topic = collections.defaultdict(list)
    for m in _messages(table_set):
        if m["topic"] in {f.topic for f in FEEDS}:
            ts = _event_ts(m)
            if ts is not None:
                by_topic[m["topic"]].append((_utc(m["timestamp"]) - ts).total_seconds())
    for topic, delays in by_topic.items():
        r = got[topic]
        assert r.messages == len(delays)
        assert r.late == sum(d > 120 for d in delays)
        assert r.negative == sum(d < 0 for d in delays)
        assert math.isclose(r.max_delay_seconds, max(delays))


def test_speed_quantiles_within_bounds(spark):
    root = str(data_dir() / "sf0.01")
    got = lake_queries.approx_speed_quantiles_by_route(spark, root).collect()
    vehicle = spark.read.parquet(f"{root}/vehicle_feed.parquet").where("speed IS NOT NULL").distinct()
    devices = spark.read.parquet(f"{root}/devices.parquet").select("deviceId", "route_id")
    speeds = collections.defaultdict(list)
    for r in vehicle.join(devices, "deviceId", "left").select("route_id", "speed").collect():
        speeds[r.route_id].append(r.speed)
    for r in got:
        values = sorted(speeds[r.route_id])
        n = len(values)
        assert r.speeds == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            close_rank = any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
            exact = values[max(target, 1) - 1]
            assert close_rank or abs(est - exact) <= 0.05 * abs(exact), (r.route_id, q, est, exact)


def test_distinct_devices_within_ten_percent(spark):
    root = str(data_dir() / "sf0.01")
    got = {r.hour: r.devices_estimate for r in lake_queries.approx_distinct_devices_hourly(spark, root).collect()}
    exact = collections.defaultdict(set)
    for f in FEEDS:
        for row in pq.read_table(data_dir() / "sf0.01" / f"{f.table}.parquet",
                                 columns=["deviceId", "timestamp"]).to_pylist():
            if row["deviceId"] is not None and row["timestamp"] is not None:
                t = _utc(row["timestamp"]).replace(minute=0, second=0, microsecond=0)
                exact[t].add(row["deviceId"])
    assert set(got) == set(exact)
    for hour, ids in exact.items():
        assert abs(got[hour] - len(ids)) <= 0.1 * len(ids)


@pytest.mark.parametrize("table_set", table_sets())
def test_device_latency_matches_brute_force(spark, table_set):
    got = {(r.topic, r.deviceId): r for r in
           message_queries.device_feed_latency(spark, str(data_dir() / table_set)).collect()}
    delays = collections.defaultdict(list)
    fields = [("deviceId", "string"), ("timestamp", "timestamp")]
    for m in _messages(table_set):
        if m["topic"] in {f.topic for f in FEEDS}:
            dev, ts = ref.decode(m["value"], fields)
            if dev is not None and ts is not None:
                delays[(m["topic"], dev)].append((_utc(m["timestamp"]) - ts).total_seconds())
    assert set(got) == set(delays)
    for key, ds in delays.items():
        r, values = got[key], sorted(ds)
        assert r.messages == len(ds)
        assert r.late == sum(d > 120 for d in ds)
        assert math.isclose(r.max_delay_seconds, max(ds))
        target = math.ceil(0.5 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r.median_delay_seconds)]
        assert any(abs(k - target) <= 0.01 * len(values) + 1 for k in ranks), (key, r.median_delay_seconds)


def test_redelivered_messages_are_shuffled_once_without_their_payloads(spark):
    # Messages made up for the test: equal and differing copies, keys of other topics, missing keys and payloads.
    at = [dt.datetime(2026, 3, 12, 8, minute) for minute in range(3)]
    rows = [(b"same", b"x" * 5000, "t", 0, 0, at[1], 0), (b"same", b"x" * 5000, "t", 1, 0, at[0], 0), (b"same", b"x" * 5000, "t", 1, 1, at[2], 0),
            (b"other", b"x", "t", 0, 1, at[0], 0), (b"other", b"y", "t", 0, 2, at[0], 0), (b"other", b"x", "u", 0, 0, at[0], 0),
            (b"empty", None, "t", 0, 3, at[0], 0), (b"empty", None, "t", 0, 4, at[1], 0), (None, b"x", "t", 0, 5, at[0], 0), (None, b"x", "t", 0, 6, at[0], 0)]
    found = messages.redelivered(spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3))
    assert {tuple(r)[:5] for r in found.collect()} == {("t", "same", 3, 2, True), ("t", "other", 2, 1, False), ("t", "empty", 2, 1, None)}
    assert {r.key: (r.last_ts - r.first_ts).seconds for r in found.collect()} == {"same": 120, "other": 0, "empty": 60}
    plan = messages.redelivered(spark.createDataFrame(rows, ENVELOPE_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "min(value" not in plan
