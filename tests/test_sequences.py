"""Bucketed ordered scans against a plain-Python scan, and bucket-width invariance."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.timefns import MICROS_PER_HOUR, bucket_of
from fleetlake.operators import journeys
from fleetlake.operators.sequences import (bucketed, consecutive_pairs, run_partials, with_previous,
                                           with_running_count, with_running_max_before)

from .conftest import data_dir
from .frames import assert_same_rows

BASE = dt.datetime(2026, 3, 2)


def _rows(seed: int = 7):
    """Invented rows: one hot key spread over many hours, small keys, equal
    timestamps, and NULL values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        ts = BASE + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        rows.append(("hot", ts, f"h{i:04d}", rnd.choice([None, 1.0, 5.0, 2.5, 9.0])))
    for k in ("a", "b"):
        for i in range(5):
            rows.append((k, BASE + dt.timedelta(minutes=10 * (i // 2)), f"{k}{i}", float(i)))
    rows.append(("c", BASE, "c0", None))
    return rows


def _df(spark):
    return spark.createDataFrame(_rows(), "k string, ts timestamp, id string, v double")


def _brute(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    prev, count, runmax = {}, {}, {}
    for key, rs in by_key.items():
        best = None
        for i, r in enumerate(rs):
            prev[r[2]] = (rs[i - 1][3], rs[i - 1][1]) if i else (None, None)
            count[r[2]] = sum(1 for x in rs[: i + 1] if x[3] is not None and x[3] > 2)
            runmax[r[2]] = best
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
    return prev, count, runmax


@pytest.mark.parametrize("width", [60 * 1_000_000, MICROS_PER_HOUR, 10**15])
def test_scans_match_brute_force(spark, width):
    df = bucketed(_df(spark).withColumn("flag", F.coalesce(F.col("v") > 2, F.lit(False))), ["k"],
                  bucket_of("ts", width))
    got = with_previous(df, ["k"], ["ts", "id"], ["v", "ts"])
    got = with_running_count(got, ["k"], ["ts", "id"], "flag", "n")
    got = with_running_max_before(got, ["k"], ["ts", "id"], "v", "m")
    prev, count, runmax = _brute(_rows())
    for r in got.collect():
        assert (r.prev_v, r.prev_ts) == prev[r.id], r
        assert r.n == count[r.id], r
        assert r.m == runmax[r.id], r


def _brute_runs(rows, gap):
    runs = {}
    for key in {r[0] for r in rows}:
        rs = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        n, last = 0, None
        for r in rs:
            if last is None or (r[1] - last).total_seconds() > gap:
                n += 1
            runs.setdefault((key, n), []).append(r)
            last = r[1]
    return {k: (min(r[1] for r in v), max(r[1] for r in v), len(v)) for k, v in runs.items()}


def _brute_steps(rows):
    out = {}
    for key in {r[0] for r in rows}:
        rs = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        out[key] = sum((b[1] - a[1]).total_seconds() for a, b in zip(rs, rs[1:]))
    return out


@pytest.mark.parametrize("width", [60 * 1_000_000, MICROS_PER_HOUR, 10**15])
def test_runs_and_pairs_match_brute_force(spark, width):
    df = bucketed(_df(spark), ["k"], bucket_of("ts", width))
    pieces = run_partials(df, ["k"], ["ts", "id"], ["ts"],
                          lambda p, c: (F.unix_micros(c["ts"]) - F.unix_micros(p["ts"])) > 300 * 1_000_000,
                          [F.min("ts").alias("a"), F.max("ts").alias("b"), F.count(F.lit(1)).alias("n")])
    merged = pieces.groupBy("k", "run").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("n"))
    got = {(r.k, r.run): (r.a, r.b, r.n) for r in merged.collect()}
    assert got == _brute_runs(_rows(), 300)
    steps = consecutive_pairs(df, ["k"], ["ts", "id"], ["ts"],
                              lambda p, c: (F.unix_micros(c["ts"]) - F.unix_micros(p["ts"])) / 1e6)
    got = {r.k: r.steps_sum for r in steps.collect()}
    want = _brute_steps(_rows())
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6


def test_sessions_and_passages_do_not_depend_on_bucket_width(spark):
    root = str(data_dir() / "odd")
    vehicle = spark.read.parquet(f"{root}/vehicle_feed.parquet")
    traffic = spark.read.parquet(f"{root}/traffic_feed.parquet")
    fine = journeys.sessions(vehicle, bucket_micros=5 * 60 * 1_000_000).toPandas()
    coarse = journeys.sessions(vehicle, bucket_micros=10**15).toPandas()
    assert_same_rows(fine, coarse)
    fine = journeys.camera_passages(traffic, bucket_micros=60 * 1_000_000).toPandas()
    coarse = journeys.camera_passages(traffic, bucket_micros=10**15).toPandas()
    assert_same_rows(fine, coarse)
    fine = journeys.distance_travelled(vehicle, bucket_micros=60 * 1_000_000).toPandas()
    coarse = journeys.distance_travelled(vehicle, bucket_micros=10**15).toPandas()
    assert_same_rows(fine, coarse)
