"""Fields that the feed schemas don't know, against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlake.feeds import FEEDS, GPS, VEHICLE
from fleetlake.plans import lake_jobs
from fleetlake.sinks import drift
from fleetlake.sources.transport import ENVELOPE_SCHEMA

from .brute_force_decoder import decode, parse_object
from .conftest import data_dir, table_sets


def _type(values: list) -> str:
    whole = [isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 for v in values]
    if all(whole):
        return "bigint"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return "double"
    return "boolean" if all(isinstance(v, bool) for v in values) else "string"


def _expected(table_set: str) -> set[tuple]:
    messages = pq.read_table(data_dir() / table_set / "feed_messages.parquet").to_pylist()
    found = set()
    for feed in FEEDS:
        fields = [(c, feed.field_type(c)) for c in feed.columns]
        own = [m["value"] for m in messages if m["topic"] == feed.topic]
        lake = pq.read_table(data_dir() / table_set / f"{feed.table}.parquet")
        filled = {c: lake.num_rows - lake[c].null_count for c in feed.columns}
        lost, spelt, values = defaultdict(int), defaultdict(set), defaultdict(list)
        for raw in own:
            given = {k: v for k, v in (parse_object(raw) or {}).items() if v is not None}
            lower = {k.lower() for k in given}
            for (c, _), value in zip(fields, decode(raw, fields)):
                filled[c] += value is not None
                lost[c] += value is None and c.lower() in lower
            for k, v in given.items():
                if k.lower() not in {c.lower() for c in feed.columns}:
                    spelt[k.lower()].add(k)
                    values[k.lower()].append(v)
        found |= {(feed.table, c, feed.field_type(c), False, filled[c], lost[c]) for c in feed.columns}
        found |= {(feed.table, min(names), _type(values[k]), True, len(values[k]), 0) for k, names in spelt.items()}
    return found


@pytest.mark.parametrize("table_set", table_sets())
def test_added_fields_become_columns(spark, table_set):
    found = lake_jobs.catalog_schema_drift(spark, str(data_dir() / table_set)).collect()
    assert {tuple(r) for r in found} == _expected(table_set)
    assert any(r.added for r in found)


def _counted(messages, seen):
    """``messages``, adding each row that is read to ``seen``."""
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return messages.mapInArrow(count, messages.schema)


def test_messages_are_read_once_to_find_fields_and_once_to_land_them(spark, tmp_path):
    # Payloads made up for the test: fields in other cases, of mixed types, null, repeated and damaged.
    payloads = [(VEHICLE, {"id": "a", "Speed": 3.5, "Seq": 1, "note": None}), (VEHICLE, {"id": "a", "Speed": 3.5, "Seq": 1, "note": None}),
                (VEHICLE, {"id": None, "speed": "fast", "seq": 2.5}), (GPS, {"id": "b", "seq": "x", "speed": 1})]
    values = [(f.topic, json.dumps(p).encode()) for f, p in payloads] + [(VEHICLE.topic, b'{"id": "c", "lost": 1'), ("other", b'{"more": 1}')]
    messages = spark.createDataFrame([(None, value, topic, 0, i, None, 0) for i, (topic, value) in enumerate(values)], ENVELOPE_SCHEMA)
    seen = spark.sparkContext.accumulator(0)
    found = drift.added_columns(_counted(messages, seen), FEEDS)
    assert found == {f.topic: {} for f in FEEDS} | {VEHICLE.topic: {"Seq": "double"}, GPS.topic: {"seq": "string"}}
    assert seen.value == len(values)
    lost = drift.land_with_added_columns(_counted(messages, seen), VEHICLE, found[VEHICLE.topic], str(tmp_path / "landed"))
    assert seen.value == 2 * len(values)
    assert dict(zip([*VEHICLE.columns, "Seq"], lost, strict=True)) == dict.fromkeys([*VEHICLE.columns, "Seq"], 0) | {"speed": 3}
    landed = spark.read.parquet(str(tmp_path / "landed"))
    assert landed.columns == [*VEHICLE.columns, "Seq"]
    rows = [(None, None, None), (None, None, 2.5), ("a", None, 1.0), ("a", None, 1.0)]
    assert Counter(map(tuple, landed.select("id", "speed", "Seq").collect())) == Counter(rows)


def test_a_log_without_messages_lands_empty_files(spark, tmp_path):
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(str(tmp_path / "log"))
    for n, messages in enumerate([spark.createDataFrame([], ENVELOPE_SCHEMA), spark.read.parquet(str(tmp_path / "log"))]):
        assert drift.added_columns(messages, FEEDS) == {f.topic: {} for f in FEEDS}
        assert drift.land_with_added_columns(messages, GPS, {}, str(tmp_path / f"landed-{n}")) == [0] * len(GPS.columns)
        assert spark.read.parquet(str(tmp_path / f"landed-{n}")).count() == 0
