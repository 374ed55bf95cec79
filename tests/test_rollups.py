"""Answers from hourly summaries against the events themselves, within the sketches' error."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.plans import lake_jobs
from fleetlake.sinks.rollups import QUANTILES, answer_periods, summarise_hours
from fleetlake.sources.tables import read_feed

from .conftest import data_dir, table_sets


@pytest.mark.parametrize("table_set", table_sets())
def test_periods_match_the_events(spark, table_set):
    root = str(data_dir() / table_set)
    events = read_feed(spark, root, VEHICLE).where("deviceId IS NOT NULL AND timestamp IS NOT NULL").distinct().collect()
    first, periods = min(e.timestamp for e in events).date(), defaultdict(list)
    for e in events:
        day = e.timestamp.date()
        for key in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("all", first)):
            periods[key].append(e)
    found = {(r.period, r.starts_on): r for r in lake_jobs.rollup_from_sketches(spark, root).collect()}
    assert set(found) == set(periods)
    for key, rows in periods.items():
        r, speeds = found[key], sorted(e.speed for e in rows if e.speed is not None)
        assert (r.events, r.speeds) == (len(rows), len(speeds))
        devices = len({e.deviceId for e in rows})
        assert abs(r.devices_estimate - devices) <= 0.1 * devices
        for name, q in QUANTILES.items():
            if speeds:
                wanted, slack = math.ceil(q * len(speeds)), 0.02 * len(speeds) + 1
                assert r[name] in speeds
                assert bisect_left(speeds, r[name]) + 1 - slack <= wanted <= bisect_right(speeds, r[name]) + slack
            else:
                assert r[name] is None


def test_hours_without_speeds(spark):
    rows = spark.sql("SELECT 'a' AS deviceId, timestamp'2026-03-02 10:00:00' AS timestamp, CAST(NULL AS DOUBLE) AS speed")
    found = answer_periods(summarise_hours(rows)).collect()
    assert {(r.period, r.events, r.speeds, r.p50) for r in found} == {(p, 1, 0, None) for p in ("day", "week", "all")}
    assert answer_periods(summarise_hours(rows.limit(0))).count() == 0
