"""Bounded ingest, reading gaps and incremental warehouse loads. Messages are made up where a test writes them."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, GPS, VEHICLE
from fleetlake.plans import lake_jobs, message_queries, stream_queries
from fleetlake.sinks import changes, maintenance
from fleetlake.sources import backlog, fs
from fleetlake.sources.tables import read_feed, read_messages
from fleetlake.sources.transport import ENVELOPE_SCHEMA, FileTransport
from fleetlake.streaming import gaps
from fleetlake.streaming.ingest import LakeLayout, ingest, read_lake, watch

from .conftest import data_dir, table_sets

ONCE = {"availableNow": True}
START = dt.datetime(2026, 3, 12, 8)


def _message(feed, n, offset, partition=0, event=None, sent=None, device="dev-1"):
    event = event or START
    value = json.dumps({"id": f"{feed.name}-{n}", "deviceId": device, "timestamp": event.isoformat(), "speed": float(n)})
    return f"{n}".encode(), value.encode(), feed.topic, partition, offset, sent or event, 0


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(backlog, "BLOCK", 7)


def test_a_backlog_lands_whole_in_small_batches_also_after_a_restart(spark, tmp_path, small_blocks):
    # Partitions of different length, offsets with holes.
    rows = [_message(VEHICLE, 100 * p + i, 3 * i, p) for p, n in enumerate([40, 3, 0, 11]) for i in range(n)]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(5)
    places = backlog.with_place(messages).orderBy("place").collect()
    assert [r.place for r in places] == list(range(len(rows)))
    assert [(r.partition, r.offset) for r in places[:7]] == [(0, 0), (1, 0), (3, 0), (0, 3), (1, 3), (3, 3), (0, 6)]

    source = backlog.lay_out(messages, [VEHICLE.topic, GPS.topic], str(tmp_path / "backlog"), 10)
    lake = str(tmp_path / "lake")
    sizes, seen = [], []
    for _ in range(3):  # two further runs find nothing
        started = stream_queries.start_ingest(spark, source, lake, (VEHICLE, GPS), ONCE)
        watch(started)
        sizes += [p["numInputRows"] for p in started[0].recentProgress if p["numInputRows"]]
        assert not any(p["numInputRows"] for p in started[1].recentProgress)
    landed = read_lake(spark, LakeLayout(lake), VEHICLE)
    assert sizes == [10, 10, 10, 10, 10, 4]
    assert sorted(r.speed for r in landed.collect()) == sorted(float(json.loads(r[1])["speed"]) for r in rows)
    # Each file holds one batch; within a partition, later batches hold later offsets.
    for r in landed.select("speed", F.input_file_name().alias("file"), F.col("_metadata.file_modification_time").alias("at")).orderBy("at").collect():
        seen.append(r.speed)
    for p in range(4):
        own = [n for n in seen if n // 100 == p]
        assert own == sorted(own)


@pytest.mark.parametrize("table_set", table_sets())
def test_bounded_ingest_of_the_log(spark, table_set):
    root = str(data_dir() / table_set)
    topics = Counter(r.topic for r in read_messages(spark, root).select("topic").collect())
    found = {r.feed: r for r in stream_queries.ingest_bounded_batches(spark, root).collect()}
    assert set(found) == {f.topic for f in FEEDS}
    for topic, r in found.items():
        assert r.rows == topics[topic]
        assert r.largest_batch <= -(-r.rows // 10) and r.batches * r.largest_batch >= r.rows


def _gaps(rows) -> set[tuple]:
    """Readings with one to four feeds, from (topic, deviceId, event time, send time)."""
    feeds = defaultdict(set)
    for topic, device, event, sent in rows:
        if device is not None and event is not None and sent <= event + dt.timedelta(minutes=2):
            feeds[device, event].add(topic)
    return {(*key, len(found), tuple(f.name for f in FEEDS if f.topic not in found)) for key, found in feeds.items() if len(found) < len(FEEDS)}


def _found(df) -> list[tuple]:
    return [(r.deviceId, r.timestamp, r.feeds_present, tuple(r.missing)) for r in df.collect()]


@pytest.mark.parametrize("table_set", table_sets())
def test_reading_gaps_of_the_log(spark, table_set):
    root = str(data_dir() / table_set)
    parsed = message_queries.parse_json_payload(spark, root).join(
        read_messages(spark, root).select("topic", "partition", "offset", F.col("timestamp").alias("sent_at")), ["topic", "partition", "offset"])
    expected = _gaps([(r.topic, r.deviceId, r.timestamp, r.sent_at) for r in parsed.collect()])
    found = _found(stream_queries.stream_reading_gaps(spark, root))
    assert len(found) == len(set(found)) and set(found) == expected


def test_gaps_are_reported_once_when_their_time_is_over(spark, tmp_path):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    runs = [
        [_message(f, 1, 0, event=at(0), sent=at(0)) for f in FEEDS[:3]],                              # open: two feeds to come
        [_message(FEEDS[3], 1, 0, event=at(0), sent=at(2)), _message(FEEDS[0], 1, 1, event=at(0), sent=at(1))],  # in time; a repeat
        [_message(f, 2, 9, event=at(9), sent=at(9)) for f in FEEDS],                                 # closes the first reading
        [_message(FEEDS[4], 1, 10, event=at(0), sent=at(10))],                                        # late: changes nothing
    ]
    reported = []
    for rows in runs:
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        watch([gaps.reading_gaps_stream(spark, FileTransport(inbox), out, str(tmp_path / "checkpoint"), ONCE)])
        reported.append(_found(gaps.read_gaps(spark, out)))
    first = ("dev-1", at(0), 4, ("emergency",))
    assert reported == [[], [], [first], [first]]
    assert _found(gaps.read_gaps(spark, out, still_open=True)) == [first]


def test_a_load_takes_only_new_landings_and_repairs_a_broken_one(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    day = "timestamp'2026-03-02 10:00:00'"
    first = spark.sql(f"SELECT 1 AS id, {day} AS timestamp UNION ALL SELECT 1, {day} UNION ALL SELECT NULL, NULL")
    late = spark.sql(f"SELECT 2 AS id, {day} AS timestamp")
    assert changes.load_changes(spark, {"a": first}, target) == ["a"]
    files = sorted(changes.read_loaded(spark, target).inputFiles())
    # A load that broke off leaves files but no mark of completion.
    late.write.parquet(f"{target}/landing=b/event_date=2026-03-02")
    assert changes.read_loaded(spark, target).count() == 3
    assert changes.load_changes(spark, {"a": first, "b": late}, target) == ["b"]
    assert changes.load_changes(spark, {"a": first, "b": late}, target) == []
    rows = changes.read_loaded(spark, target)
    assert Counter((r.id, str(r.event_date)) for r in rows.collect()) == {(1, "2026-03-02"): 2, (2, "2026-03-02"): 1, (None, "None"): 1}
    assert set(files) < set(rows.inputFiles())
    assert fs.exists(spark, f"{target}/landing=b/_SUCCESS")


def test_backlog_inserts_parse_each_message_once(spark):
    rows = [_message(VEHICLE, 1, 5), _message(VEHICLE, 1, 4), _message(VEHICLE, 2, 6), _message(GPS, 3, 0)]
    # Payloads made up to have no id: none given, null, and damaged text.
    rows += [(None, value, VEHICLE.topic, 0, 7 + i, START, 0) for i, value in enumerate([b'{"speed": 9}', b'{"id": null, "speed": 9}', b'{"id": "x"', None])]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    lake = spark.createDataFrame([(f"{VEHICLE.name}-2",), (None,)], "id string").select(*[F.col(c) if c == "id" else F.lit(None).cast(VEHICLE.field_type(c)).alias(c) for c in VEHICLE.columns])
    candidates = maintenance.backlog_candidates(messages, VEHICLE)
    assert sorted((r.id, r.speed) for r in candidates.collect()) == [(f"{VEHICLE.name}-1", 1.0), (f"{VEHICLE.name}-2", 2.0)]
    inserts = maintenance.backlog_inserts(messages, VEHICLE, lake)
    assert [(r.id, r.speed) for r in inserts.collect()] == [(f"{VEHICLE.name}-1", 1.0)]
    plan = inserts._jdf.queryExecution().optimizedPlan().toString()
    assert sum("from_json" in step for step in plan.splitlines()) == 1


@pytest.mark.parametrize("table_set", table_sets())
def test_incremental_loads_equal_a_full_load(spark, table_set):
    from fleetlake.sinks.maintenance import backlog_inserts

    root = str(data_dir() / table_set)
    expected = {}
    for f in (VEHICLE, GPS):
        lake = read_feed(spark, root, f)
        added = backlog_inserts(read_messages(spark, root), f, lake)
        for n, part in enumerate([lake, added]):
            for r in part.groupBy(F.to_date("timestamp").alias("day")).count().collect():
                rows, new = expected.get((f.name, r.day), (0, 0))
                expected[f.name, r.day] = rows + r["count"], new + n * r["count"]
    found = lake_jobs.load_warehouse_changes(spark, root).collect()
    for target in ("primary", "backup"):
        assert {(r.feed, r.event_date): (r.rows, r.added) for r in found if r.target == target and r.feed in ("vehicle", "gps")} == expected
