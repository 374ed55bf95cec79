"""Fastest camera paths against a plain search over all intermediate cameras."""

from __future__ import annotations

import math
import random

import pytest

from fleetlake.operators.roads import fastest_paths
from fleetlake.plans import lake_jobs, lake_queries

from .conftest import data_dir, table_sets


def _check(found, sections) -> None:
    cameras = {c for a, b, _ in sections for c in (a, b)}
    direct = {(a, b): s for a, b, s in sections if a != b}
    best = dict(direct)
    for via in cameras:
        for a in cameras:
            if (a, via) in best:
                for b in cameras - {a}:
                    if (via, b) in best:
                        best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    assert {(r.from_camera, r.to_camera) for r in found} == set(best) and len(found) == len(best)
    for r in found:
        assert r.seconds == pytest.approx(best[r.from_camera, r.to_camera], abs=1e-4)
        assert (r.path[0], r.path[-1]) == (r.from_camera, r.to_camera)
        assert sum(direct[step] for step in zip(r.path, r.path[1:])) == pytest.approx(r.seconds, abs=1e-4)


def test_paths_over_made_up_sections(spark, tmp_path):
    rng = random.Random(4)
    pairs = {(rng.randint(0, 24), rng.randint(0, 24)) for _ in range(60)} | {(k, k + 1) for k in range(30, 45)}
    # Small whole numbers, so that many paths are equally fast; some sections take no time.
    sections = [(f"c{a}", f"c{b}", float(rng.randint(0, 5))) for a, b in sorted(pairs)]
    frame = spark.createDataFrame(sections, "from_camera string, to_camera string, p50_seconds double")
    _check(fastest_paths(frame, str(tmp_path)).collect(), sections)


def test_no_sections_no_paths(spark, tmp_path):
    none = spark.createDataFrame([], "from_camera string, to_camera string, p50_seconds double")
    assert fastest_paths(none, str(tmp_path)).count() == 0


@pytest.mark.parametrize("table_set", table_sets())
def test_paths_of_the_lake(spark, table_set):
    root = str(data_dir() / table_set)
    sections = [(r.from_camera, r.to_camera, r.p50_seconds) for r in lake_queries.camera_travel_times(spark, root).collect()]
    _check(lake_jobs.fastest_camera_paths(spark, root).collect(), sections)
