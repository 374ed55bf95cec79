"""Payload decoding edge cases, encoding round trips and the producer fan-out."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampType

from fleetlake.feeds import EMERGENCY, FEEDS, GPS, VEHICLE
from fleetlake.functions.geo import coordinates
from fleetlake.functions.payloads import encode, parse_payload
from fleetlake.operators.readings import fan_out

SCHEMA = StructType([StructField("k", StringType()), StructField("p", StringType()), StructField("d", DoubleType()),
                     StructField("i", IntegerType()), StructField("t", TimestampType())])

# Payloads made up for the test, each with the fields it must decode to.
EDGE_CASES = [
    (None, {}),
    ("", {}),
    ("null", {}),
    ("{}", {}),
    ("not json", {}),
    ('{"k":"a","d":', {}),
    ('[{"k":"a"}]', {}),
    ('{"K":"a","z":1}', {}),
    ('{"k":"a","d":"fast","i":3}', {"k": "a", "i": 3}),
    ('{"k":"a","d":"1.5"}', {"k": "a"}),
    ('{"k":"a","d":7,"i":1.5}', {"k": "a", "d": 7.0}),
    ('{"k":"a","i":3000000000}', {"k": "a"}),
    ('{"k":"a","d":"NaN"}', {"k": "a"}),
    ('{"k":"a","t":"2024-01-01T10:00:00.123456"}', {"k": "a", "t": dt.datetime(2024, 1, 1, 10, 0, 0, 123456)}),
    ('{"k":"a","t":"2024-01-01T10:00:00+01:00"}', {"k": "a", "t": dt.datetime(2024, 1, 1, 9)}),
    ('{"k":"a","t":1704103200}', {"k": "a", "t": dt.datetime(2024, 1, 1, 10)}),
    ('{"k":"a","t":"soon"}', {"k": "a"}),
]


def test_decoding_edge_cases(spark):
    df = spark.createDataFrame([(p,) for p, _ in EDGE_CASES], "v string")
    got = df.select(parse_payload(F.col("v"), SCHEMA).alias("j")).select("j.*").collect()
    for (payload, want), row in zip(EDGE_CASES, got):
        for field in SCHEMA.fieldNames():
            assert row[field] == want.get(field), (payload, field, row[field])


def test_location_text_and_numbers(spark):
    df = spark.createDataFrame([('{"p":[51.50, -0.1200]}',)], "v string")
    (row,) = df.select(parse_payload(F.col("v"), SCHEMA)["p"].alias("p")).collect()
    assert json.loads(row.p) == [51.5, -0.12]


@pytest.mark.parametrize("text,lat,lon", [
    ("[53.1,-1.2]", 53.1, -1.2), ("[ 5.3e1 , -1 ]", 53.0, -1.0), ("[53.1]", None, None), ("[]", None, None),
    ("53.1,-1.2", None, None), ("[1,2,3]", None, None), ('[1,"x"]', None, None), ("[1,null]", None, None),
    (None, None, None)])
def test_coordinates(spark, text, lat, lon):
    df = spark.createDataFrame([(text,)], "location string")
    a, b = coordinates("location")
    (row,) = df.select(a.alias("a"), b.alias("b")).collect()
    assert (row.a, row.b) == (lat, lon)


def test_replay_encoding_decodes_back_to_the_row(spark):
    # Rows made up for the test: Unicode, line breaks, NULLs and odd locations.
    rows = [
        ("e-1", "veh-1", "inc-1", "Fire", dt.datetime(2026, 3, 2, 10, 0, 0, 123456), "[51.5,-0.12]", "Active",
         "line one\nline two ünïcødé"),
        ("e-2", None, None, "None", None, "53.1,-1.2", " Active ", ""),
        (None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, EMERGENCY.schema)
    encoded = df.select(encode(EMERGENCY).alias("json"))
    back = encoded.select(parse_payload(F.col("json"), EMERGENCY.schema).alias("r")).select("r.*").collect()
    for original, decoded in zip(rows, back):
        for i, c in enumerate(EMERGENCY.columns):
            a, b = original[i], decoded[c]
            if c == "location" and a is not None and a.startswith("["):
                a, b = json.loads(a), json.loads(b)
            assert a == b, (c, a, b)
    texts = [r.json for r in encoded.collect()]
    assert '"timestamp":"2026-03-02T10:00:00.123456"' in texts[0]
    assert '"location":[51.5,-0.12]' in texts[0]
    assert '"deviceId":null' in texts[1]


def test_fan_out_gives_five_decodable_messages_per_reading(spark):
    # A reading made up for the test, with no vehicle type (defaults to private).
    reading = spark.createDataFrame(
        [(17, "dev-1", dt.datetime(2026, 3, 2, 10, 0, 1, 5), 51.5, -0.12, 20.5, 11.25, "North-East", "make-1",
          "model-1", 2021, "Petrol", None, "cam-3", "abc", 4.5, "Rain", 1.5, 20.0, 50, 42.0, "inc-17", "Fire",
          "Active", "incident 17")],
        "readingId long, deviceId string, timestamp timestamp, latitude double, longitude double, speed double, "
        "gpsSpeed double, direction string, make string, model string, year int, fuelType string, "
        "vehicleType string, cameraId string, snapshot string, temperature double, weatherCondition string, "
        "precipitation double, windSpeed double, humidity int, airQualityIndex double, incidentId string, "
        "type string, status string, description string")
    msgs = {r.topic: r for r in fan_out(reading).collect()}
    assert sorted(msgs) == sorted(f.topic for f in FEEDS)
    for f in FEEDS:
        m = msgs[f.topic]
        assert m.key == f"{f.name}-17"
        obj = json.loads(m.value)
        assert list(obj) == f.columns
        assert obj["id"] == m.key
        assert obj["timestamp"] == "2026-03-02T10:00:01.000005"
        if "location" in obj:
            assert obj["location"] == [51.5, -0.12]
    assert json.loads(msgs[GPS.topic].value)["speed"] == 11.25
    assert json.loads(msgs[GPS.topic].value)["vehicleType"] == "private"
    assert json.loads(msgs[VEHICLE.topic].value)["speed"] == 20.5


def test_text_after_an_object_is_not_an_object(spark):
    from fleetlake.feeds import GPS
    from fleetlake.functions.payloads import decode, is_json_object, payload_fault

    # Payloads made up for the test: an object followed by stray text, and a clean one.
    values = ['{"id": "g-1"} trailing', '{"id": "g-2", "deviceId": "d", "timestamp": "2026-03-02T10:00:00", '
              '"speed": 1.0, "direction": "N", "vehicleType": "bus"}\n']
    df = spark.createDataFrame([(v.encode(), "gps_data") for v in values], "value binary, topic string")
    decoded = [r.id for r in decode(df, GPS).collect()]
    assert decoded == [None, "g-2"]
    flags = df.select(is_json_object(F.col("value").cast("string")).alias("o"),
                      payload_fault(F.col("value"), GPS).alias("f")).collect()
    assert [(r.o, r.f) for r in flags] == [(False, "unparseable"), (True, None)]
