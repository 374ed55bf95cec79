"""Streaming jobs read a message log that is a folder of files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.plans import stream_queries
from fleetlake.sources.transport import ENVELOPE_SCHEMA

START = dt.datetime(2026, 3, 2, 10)
VALUES = {"string": "text", "double": 12.5, "int": 7}
#: Each job with the rows that it finds in the log below.
JOBS = [
    ("ingest_quarantine_bad_payloads", 1),
    ("repair_quarantined_messages", 1),
    ("stream_align_exact", 5),
    ("route_deviation_alerts", 1),
    ("stream_align_interval", 19),
    ("stream_device_event_counts", 5),
    ("stream_incident_state", 1),
    ("stream_late_rows_side_output", 1),
    ("stream_journey_sessions", 2),
    ("stream_reading_gaps", 2),
    ("stream_window_alignment", 4),
]


def _payload(feed, minute):
    event = {f.name: VALUES.get(f.dataType.simpleString()) for f in feed.schema.fields}
    return event | {"id": f"{feed.name}-{minute}", "deviceId": "d", "location": [0.2, 0.8],
                    "timestamp": (START + dt.timedelta(minutes=minute)).isoformat()}


def _messages():
    """Messages made up for the test: four whole readings of a vehicle off its route, three vehicle events
    alone (one misspelt, one late), and a reading a day later, which closes the windows before it."""
    sent = [(f, _payload(f, minute), minute) for minute in range(4) for f in FEEDS]
    misspelt = _payload(VEHICLE, 5)
    misspelt["Speed"] = misspelt.pop("speed")
    sent += [(VEHICLE, _payload(VEHICLE, 4), 4), (VEHICLE, misspelt, 5), (VEHICLE, _payload(VEHICLE, -60), 6)]
    sent += [(f, _payload(f, 1440), 1440) for f in FEEDS]
    return [(None, json.dumps(event).encode(), f.topic, 0, i, START + dt.timedelta(minutes=minute, seconds=1), 0)
            for i, (f, event, minute) in enumerate(sent)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A table root whose message log is a folder of three files."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("d", 1)], "deviceId string, route_id bigint").write.parquet(f"{root}/devices.parquet")
    spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "route_id bigint, origin_lat double, origin_lon double, dest_lat double, dest_lon double"
                          ).write.parquet(f"{root}/routes.parquet")
    spark.createDataFrame(_messages(), ENVELOPE_SCHEMA).repartition(3).write.parquet(f"{root}/feed_messages.parquet")
    return root


@pytest.mark.parametrize("job,rows", JOBS)
def test_a_log_in_many_files_is_read_whole(spark, root, job, rows):
    assert getattr(stream_queries, job)(spark, root).count() == rows
