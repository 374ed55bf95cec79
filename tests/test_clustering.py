"""The rewritten vehicle table: same rows, and few files for an area or an hour."""

from __future__ import annotations

import math
from collections import Counter

from fleetlake.feeds import VEHICLE
from fleetlake.functions.geo import with_coordinates
from fleetlake.plans import lake_jobs
from fleetlake.sinks import clustering, tables
from fleetlake.sources.tables import read_feed

from .conftest import data_dir


def test_an_area_or_an_hour_touches_few_files(spark):
    root = str(data_dir() / "sf0.01")
    files = lake_jobs.cluster_lake_by_place_and_time(spark, root).collect()
    rows = with_coordinates(read_feed(spark, root, VEHICLE)).collect()
    assert 50 <= len(files) <= 100 and sum(f.rows for f in files) == len(rows)
    located = [r for r in rows if None not in (r.latitude, r.longitude, r.timestamp)]
    filled = [f for f in files if f.min_timestamp]
    hours = {r.timestamp.replace(minute=0, second=0, microsecond=0) for r in located}
    touched = [sum(f.min_timestamp.replace(minute=0, second=0, microsecond=0) <= h <= f.max_timestamp for f in filled) for h in hours]
    assert sum(touched) / len(hours) <= 0.6 * len(files)
    squares = {(math.floor(r.latitude * 10), math.floor(r.longitude * 10)) for r in located}
    touched = [sum(f.min_latitude * 10 <= y + 1 and f.max_latitude * 10 >= y and f.min_longitude * 10 <= x + 1 and f.max_longitude * 10 >= x
                   for f in filled) for y, x in squares]
    assert sum(touched) / len(squares) <= 0.25 * len(files)


def test_rows_stay_and_one_crowded_place_fills_many_files(spark, tmp_path):
    # Made up for the test: most rows at one place and time, some without any.
    rows = [(str(i), "[1.5,2.5]" if i % 9 else None, 1_700_000_000 if i % 7 else None) for i in range(3000)] + [(None, None, None)] * 40
    given = spark.createDataFrame(rows, "id string, location string, t bigint").selectExpr("id", "location", "timestamp_seconds(t) AS timestamp")
    given.write.parquet(str(tmp_path / "given"))
    tables.create_database(spark, "clustering_test", str(tmp_path / "catalog"))
    tables.create_external(spark, "clustering_test.places", str(tmp_path / "given"))
    clustering.cluster(spark, "clustering_test.places", str(tmp_path / "versions"))
    after = spark.table("clustering_test.places")
    assert after.schema == given.schema and Counter(after.collect()) == Counter(given.collect())
    assert clustering.file_ranges(after).count() >= 50
