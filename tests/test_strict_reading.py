"""What counts as one JSON object, a timestamp or a position. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import GPS
from fleetlake.functions.geo import coordinates
from fleetlake.functions.payloads import decode, is_json_object, payload_fault, payload_text
from fleetlake.operators.quality import canonical

NOT_ONE_OBJECT = [b'{"id":"a"} {"id":"b"}', b'{"id":"a"}, {"id":"b"}', b"{'id':'a'}", b'{"id":"a\xff"}', b'{"id":"a"} x',
                  b'{"id":"a","id":"b"}', b'[{"id":"a"}]', b'"a"', b"", b'{"id":']


def _messages(spark, values):
    rows = [(bytearray(v), GPS.topic, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, n int")


def test_anything_but_one_object_decodes_to_nulls_and_is_unparseable(spark):
    messages = _messages(spark, NOT_ONE_OBJECT)
    for row in decode(messages, GPS).collect():
        assert not any(row)
    facts = messages.select(is_json_object(payload_text("value")).alias("ok"), payload_fault(F.col("value"), GPS).alias("fault"))
    assert {tuple(r) for r in facts.collect()} == {(False, "unparseable")}


@pytest.mark.parametrize("written, expected", [
    ('"2026-03-12T10:00:00.25"', dt.datetime(2026, 3, 12, 10, 0, 0, 250000)),
    ('"2026-03-12T10:00:00+01:00"', dt.datetime(2026, 3, 12, 9)),
    ("1773360000", dt.datetime(2026, 3, 13)),
    ("1773360000.5", dt.datetime(2026, 3, 13, 0, 0, 0, 500000)),
    ('"1773360000"', None), ('"10:00:00"', None), ('"2026-13-45T99:99:99"', None), ("true", None), ("null", None)])
def test_timestamps(spark, written, expected):
    row = decode(_messages(spark, [f'{{"id":"a","timestamp":{written}}}'.encode()]), GPS).selectExpr(
        "id", "date_format(timestamp, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\") AS at").first()
    assert row.id == "a"
    assert (row.at and dt.datetime.fromisoformat(row.at)) == expected


@pytest.mark.parametrize("payload", ['{"id":"a","timestamp":1773360000,"meta":{"timestamp":"x"}}', '{"id":"a","time\\u0073tamp":"2026-03-13T00:00:00"}'])
def test_only_the_field_itself_tells_how_its_time_is_written(spark, payload):
    row = decode(_messages(spark, [payload.encode()]), GPS).selectExpr("unix_seconds(timestamp) AS at").first()
    assert row.at == 1773360000


def test_a_timestamp_that_is_no_instant_is_a_bad_type(spark):
    full = '{"id":"a","deviceId":"d","timestamp":"%s","speed":1.5,"direction":"N","vehicleType":"car"}'
    messages = _messages(spark, [(full % t).encode() for t in ("2026-03-12T10:00:00", "2026-13-45T99:99:99")])
    assert [r[0] for r in messages.orderBy("n").select(payload_fault(F.col("value"), GPS)).collect()] == [None, "bad_type"]


def test_only_an_array_of_two_numbers_is_a_position(spark):
    texts = ["[53.1,-1.2]", " [53.1, -1.2] ", "[53.1,-1.2] x", "[53.1,-1.2]]", "[53.1,-1.2][1,2]", "[53.1,-1.2],[1,2]", "[53.1]", "53.1,-1.2", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, location string")
    found = [tuple(r) for r in rows.orderBy("n").select(*coordinates("location")).collect()]
    assert found == [(53.1, -1.2)] * 2 + [(None, None)] * 7


def test_categories_ignore_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("\tSunny",), ("rain\n",), ("Sun ny",)], "raw string")
    assert [r[0] for r in rows.select(canonical(F.col("raw"), ["Sunny", "Rain"])).collect()] == ["Sunny", "Rain", None]
