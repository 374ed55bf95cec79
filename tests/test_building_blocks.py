"""Single building blocks: encoding, publishing, flattening and landing give
back exactly the rows they were given."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, GPS, VEHICLE, WEATHER
from fleetlake.functions.payloads import parse_payload
from fleetlake.operators.messages import decode_feed
from fleetlake.plans import building_blocks as bb
from fleetlake.sources.tables import read_feed, read_messages

from .conftest import data_dir, table_sets


def _rows(df, columns):
    out = collections.Counter()
    for r in df.select(*columns).collect():
        values = []
        for c in columns:
            v = r[c]
            if c == "location" and v is not None:
                try:
                    v = json.dumps(json.loads(v))
                except ValueError:
                    pass
            values.append(v)
        out[tuple(values)] += 1
    return out


def _decoded(df, feed, column="value"):
    return df.select(parse_payload(F.col(column).cast("string"), feed.schema).alias("r")).select("r.*")


@pytest.mark.parametrize("table_set", table_sets())
def test_encoded_events_decode_to_the_lake_rows(spark, table_set):
    root = str(data_dir() / table_set)
    messages = bb.encode_json_payload(spark, root)
    for feed in FEEDS:
        own = messages.where(F.col("topic") == feed.topic)
        assert _rows(_decoded(own, feed), feed.columns) == _rows(read_feed(spark, root, feed), feed.columns)
    ids = messages.select("key", parse_payload(F.col("value"), VEHICLE.schema)["id"].alias("id"))
    assert ids.where(~F.col("key").eqNullSafe(F.col("id"))).count() == 0


@pytest.mark.parametrize("table_set", table_sets())
def test_published_events_read_back_whole(spark, table_set):
    root = str(data_dir() / table_set)
    back = bb.sink_topic_publish(spark, root)
    assert _rows(_decoded(back, GPS), GPS.columns) == _rows(read_feed(spark, root, GPS), GPS.columns)


@pytest.mark.parametrize("table_set", table_sets())
def test_landing_and_flattening_keep_every_message(spark, table_set):
    root = str(data_dir() / table_set)
    messages = read_messages(spark, root)
    weather = decode_feed(messages, WEATHER)
    vehicle = decode_feed(messages, VEHICLE)
    assert _rows(bb.stream_watermark(spark, root), WEATHER.columns) == _rows(weather, WEATHER.columns)
    assert _rows(bb.project_flatten_alias(spark, root), WEATHER.columns) == _rows(weather, WEATHER.columns)
    assert _rows(bb.sink_parquet_append(spark, root), VEHICLE.columns) == _rows(vehicle, VEHICLE.columns)
