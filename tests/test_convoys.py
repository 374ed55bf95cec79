"""Vehicles travelling together against every pair of sightings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fleetlake.feeds import TRAFFIC
from fleetlake.operators.convoys import travelling_together
from fleetlake.plans import lake_queries
from fleetlake.sources.tables import read_feed

from .conftest import data_dir, table_sets


def _expected(sightings) -> set[tuple]:
    cameras, met = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for vehicle, camera, at in sightings:
        if None not in (vehicle, camera, at):
            cameras[camera].add((at, vehicle.strip(" \t\n\v\f\r").lower()))
    for camera, seen in cameras.items():
        seen = sorted(seen)
        for i, (at, vehicle) in enumerate(seen):
            for later, other in seen[i + 1:]:
                if later - at > dt.timedelta(minutes=5):
                    break
                if other != vehicle:
                    met[min(vehicle, other), max(vehicle, other), at.date()][camera].append(at)
    return {(*key, len(places), min(map(min, places.values())), max(map(max, places.values()))) for key, places in met.items() if len(places) >= 3}


@pytest.mark.parametrize("table_set", table_sets())
def test_pairs_of_the_lake(spark, table_set):
    root = str(data_dir() / table_set)
    rows = [(r.deviceId, r.cameraId, r.timestamp) for r in read_feed(spark, root, TRAFFIC).collect()]
    assert {tuple(r) for r in lake_queries.vehicles_travelling_together(spark, root).collect()} == _expected(rows)


def test_pairs_at_crowded_cameras(spark):
    # Sightings made up for the test: times on a grid, so that many are exactly five minutes apart; one crowded camera.
    rng = random.Random(6)
    start = dt.datetime(2026, 3, 2, 22)
    rows = [(rng.choice(["a", " A", "b", "c", "d\t", "e", None]), rng.choice(["k1", "k1", "k1", "k2", "k3", "k4", None]),
             start + dt.timedelta(minutes=rng.randint(0, 240) * 2.5)) for _ in range(500)]
    found = travelling_together(spark.createDataFrame(rows + rows[:50], "deviceId string, cameraId string, timestamp timestamp")).collect()
    assert len(found) > 5
    assert {tuple(r) for r in found} == _expected(rows)
