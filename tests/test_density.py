"""The traffic map against dividing the squares one by one."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.functions.geo import with_coordinates
from fleetlake.operators.density import traffic_density
from fleetlake.plans import lake_queries
from fleetlake.sources.tables import read_feed

from .conftest import data_dir, table_sets


def _expected(rows) -> set[tuple]:
    """``rows`` are distinct (vehicle, latitude, longitude) of positions, with repeats."""
    shown = set()

    def squares(rows, side):
        found = defaultdict(list)
        for row in rows:
            found[math.floor(row[1] / side) * side, math.floor(row[2] / side) * side].append(row)
        return found

    def divide(corner, rows, side):
        quarters = squares(rows, side / 2)
        if side > 1 / 64 and all(len({r[0] for r in q}) >= 5 for q in quarters.values()):
            for at, quarter in quarters.items():
                divide(at, quarter, side / 2)
        elif len({r[0] for r in rows}) >= 5:
            shown.add((*corner, side, len({r[0] for r in rows}), len(rows)))

    for corner, inside in squares(rows, 1.0).items():
        divide(corner, inside, 1.0)
    return shown


@pytest.mark.parametrize("table_set", [*table_sets(), "sf0.01"])
def test_map_of_the_lake(spark, table_set):
    root = str(data_dir() / table_set)
    rows = with_coordinates(read_feed(spark, root, VEHICLE).distinct()).where("deviceId IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    given = [(r.deviceId.strip(" \t\n\v\f\r").lower(), r.latitude, r.longitude) for r in rows.collect()]
    assert {tuple(r) for r in lake_queries.publish_traffic_density(spark, root).collect()} == _expected(given)


def test_map_of_crowded_and_lonely_squares(spark):
    # Positions made up for the test: crowds around a few places, corners of squares, and both sides of zero.
    rng = random.Random(2)
    places = [(0.0, 0.0), (-0.5, 0.25), (1.015625, -1.0), (51.3, -0.2)]
    rows = []
    for i in range(4000):
        y, x = rng.choice(places)
        spread = rng.choice([0, 0.01, 0.2])
        rows.append((str(i), f"v{rng.randint(0, 30)}", y + rng.uniform(-spread, spread), x + rng.uniform(-spread, spread)))
    frame = spark.createDataFrame([(i, rng.choice([v, v.upper(), f" {v}"]), f"[{y!r},{x!r}]") for i, v, y, x in rows], "id string, deviceId string, location string")
    found = [tuple(r) for r in traffic_density(frame.unionByName(frame.limit(100))).collect()]
    assert len({r[2] for r in found}) >= 3 and set(found) == _expected([r[1:] for r in rows]) and len(found) == len(set(found))
