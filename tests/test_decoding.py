"""Decoders and the fault classifier against a plain-Python brute force."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq
import pytest

from fleetlake.feeds import FEEDS
from fleetlake.plans import message_queries

from . import brute_force_decoder as ref
from .conftest import data_dir, table_sets
from .frames import _close, _norm


def _fields(feed):
    return [(c, feed.field_type(c)) for c in feed.columns]


def _messages(table_set: str):
    return pq.read_table(data_dir() / table_set / "feed_messages.parquet").to_pylist()


def _location_value(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return text


@pytest.mark.parametrize("table_set", table_sets())
@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f.name)
def test_feed_decoder_matches_brute_force(spark, feed, table_set):
    job = getattr(message_queries, f"feed_{feed.name}")
    got = {(r["partition"], r["offset"]): r for r in
           (row.asDict() for row in job(spark, str(data_dir() / table_set)).collect())}
    msgs = [m for m in _messages(table_set) if m["topic"] == feed.topic]
    assert len(got) == len(msgs)
    for m in msgs:
        want = dict(zip(feed.columns, ref.decode(m["value"], _fields(feed))))
        have = got[(m["partition"], m["offset"])]
        for c in feed.columns:
            a, b = have[c], want[c]
            if c == "location":
                a, b = _location_value(a), _location_value(b)
            assert _close(_norm(a), _norm(b)), (feed.name, c, m["value"], a, b)


@pytest.mark.parametrize("table_set", table_sets())
def test_common_fields_and_object_flag(spark, table_set):
    rows = message_queries.parse_json_payload(spark, str(data_dir() / table_set)).collect()
    got = {(r.topic, r.partition, r.offset): r for r in rows}
    msgs = [m for m in _messages(table_set) if m["topic"] in {f.topic for f in FEEDS}]
    assert len(got) == len(msgs)
    fields = [("id", "string"), ("deviceId", "string"), ("timestamp", "timestamp")]
    for m in msgs:
        r = got[(m["topic"], m["partition"], m["offset"])]
        want = ref.decode(m["value"], fields)
        assert [_norm(r.id), _norm(r.deviceId), _norm(r.timestamp)] == [_norm(x) for x in want], m["value"]
        assert r.is_object == (ref.parse_object(m["value"]) is not None), m["value"]


@pytest.mark.parametrize("table_set", table_sets())
def test_validation_report_counts_faults(spark, table_set):
    report = {r.topic: r.asDict() for r in
              message_queries.payload_validation_report(spark, str(data_dir() / table_set)).collect()}
    for feed in FEEDS:
        msgs = [m for m in _messages(table_set) if m["topic"] == feed.topic]
        faults = collections.Counter(ref.fault(m["value"], _fields(feed)) for m in msgs)
        r = report[feed.topic]
        assert r["messages"] == len(msgs)
        assert r["clean"] == faults[None]
        for name in ("unparseable", "missing_field", "bad_type"):
            assert r[name] == faults[name], (feed.topic, name)
        assert r["unknown_field"] == sum(ref.unknown_field(m["value"], _fields(feed)) for m in msgs)
        assert r["clean"] + r["unparseable"] + r["missing_field"] + r["bad_type"] == r["messages"]
