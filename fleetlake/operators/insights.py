"""Analytical summaries of the lake: cameras, weather, routes, rankings and
approximate statistics.

All of them are grouped aggregates or per-group top-k filters, which Spark
reduces map-side before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..feeds import FEEDS
from ..functions.rows import distinct_events, keyed_events
from ..functions.timefns import seconds_between, utc_date, utc_hour


def _route_of(devices: DataFrame) -> DataFrame:
    return devices.select("deviceId", "route_id")


def camera_hourly_counts(traffic: DataFrame) -> DataFrame:
    """Per camera and UTC hour: sightings, distinct vehicles, sightings with a snapshot."""
    # Snapshots run to several KB: their hash tells rows apart without moving them.
    seen = (traffic.where(F.col("cameraId").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("has_snapshot", F.coalesce(F.col("snapshot") != "", F.lit(False)))
            .withColumn("snapshot_hash", F.xxhash64("snapshot")))
    ev = distinct_events(seen, ["id", "deviceId", "cameraId", "timestamp", "has_snapshot", "snapshot_hash"])
    return (ev.groupBy("cameraId", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.countDistinct("deviceId").alias("devices"),
                 F.count_if("has_snapshot").alias("with_snapshot")))


def _exact_quantile(counts: DataFrame, groups: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Per group, the smallest value that at least each share of its rows do not exceed.

    ``counts`` holds a row per group and distinct ``value`` with its number of
    rows ``n``, so that a busy group is ordered by its distinct values only.
    """
    upto = Window.partitionBy(*groups).orderBy(value)
    whole = Window.partitionBy(*groups)
    ranked = (counts.withColumn("upto", F.sum("n").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("total", F.sum("n").over(whole)))
    # Whole percents keep the comparison exact.
    return ranked.groupBy(*groups).agg(*[
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * round(100 * share), F.col(value))).alias(name)
        for name, share in shares.items()])


def _durations(spans: DataFrame, groups: list[str], rows: str, extreme: Column) -> DataFrame:
    """Per group: rows, distinct devices, median, 90th percentile and an extreme of ``seconds``."""
    totals = spans.groupBy(*groups).agg(F.count(F.lit(1)).alias(rows), F.countDistinct("deviceId").alias("devices"), extreme)
    counts = spans.groupBy(*groups, "seconds").agg(F.count(F.lit(1)).alias("n"))
    quantiles = _exact_quantile(counts, groups, "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})
    return totals.join(quantiles, groups)


def camera_dwell_times(passages: DataFrame) -> DataFrame:
    """Per camera and UTC day on which a passage began: how long passages last."""
    spans = passages.select("cameraId", utc_date("first_ts").alias("event_date"), "deviceId",
                            seconds_between("last_ts", "first_ts").alias("seconds"))
    out = _durations(spans, ["cameraId", "event_date"], "passages", F.max("seconds").alias("max_seconds"))
    return out.select("cameraId", "event_date", "passages", "devices", "p50_seconds", "p90_seconds", "max_seconds")


def camera_travel_times(passages: DataFrame, break_seconds: int = 15 * 60) -> DataFrame:
    """Per pair of cameras that vehicles pass one after the other: how long the way takes.

    Ways that take longer than ``break_seconds`` are breaks in driving and do
    not count. A passage meets the next one through its number, so a busy
    vehicle's passages need not be in one task.
    """
    start = passages.select("deviceId", "seq", F.col("cameraId").alias("from_camera"), "last_ts")
    end = passages.select("deviceId", (F.col("seq") - 1).alias("seq"), F.col("cameraId").alias("to_camera"), "first_ts")
    trips = (start.join(end, ["deviceId", "seq"])
             .select("from_camera", "to_camera", "deviceId", seconds_between("first_ts", "last_ts").alias("seconds"))
             .where(F.col("seconds") <= break_seconds))
    out = _durations(trips, ["from_camera", "to_camera"], "trips", F.min("seconds").alias("min_seconds"))
    return out.select("from_camera", "to_camera", "trips", "devices", "p50_seconds", "p90_seconds", "min_seconds")


def _mean_parts(name: str) -> list:
    """Sum and count of a column, from which a later aggregate takes its mean."""
    return [F.sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_n")]


def _mean_of_parts(name: str):
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))


def weather_by_route_hour(weather: DataFrame, devices: DataFrame) -> DataFrame:
    """Per assigned route (NULL one group) and UTC hour: weather and air quality.

    Readings are summed up per device before its route is looked up, so a busy
    device brings one row an hour to the join.
    """
    ev = keyed_events(weather, ["id", "deviceId", "timestamp", "temperature", "precipitation",
                                "airQualityIndex", "windSpeed"])
    hourly = (ev.groupBy("deviceId", utc_hour("timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("readings"), *_mean_parts("temperature"), *_mean_parts("airQualityIndex"),
                   F.max("precipitation").alias("precipitation"), F.max("windSpeed").alias("windSpeed")))
    return (hourly.join(_route_of(devices), "deviceId", "left").groupBy("route_id", "hour")
            .agg(F.sum("readings").alias("readings"),
                 _mean_of_parts("temperature").alias("avg_temperature"),
                 F.max("precipitation").alias("max_precipitation"),
                 _mean_of_parts("airQualityIndex").alias("avg_air_quality"),
                 F.max("windSpeed").alias("max_wind")))


def top_devices(vehicle: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most distinct vehicle events (ties by deviceId)."""
    counts = (vehicle.where(F.col("deviceId").isNotNull() & F.col("id").isNotNull())
              .groupBy("deviceId").agg(F.countDistinct("id").alias("events")))
    top = counts.orderBy(F.desc("events"), F.asc("deviceId")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("deviceId"))
    return top.select(F.row_number().over(w).alias("rank"), "deviceId", "events")


def fastest_per_route(vehicle: DataFrame, devices: DataFrame, k: int = 3) -> DataFrame:
    """Per assigned route, the ``k`` fastest distinct vehicle events (ties by id).

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each task sends at most ``k`` rows per route however many
    events a route has.
    """
    ev = distinct_events(vehicle.where(F.col("id").isNotNull() & F.col("speed").isNotNull()),
                         ["id", "deviceId", "timestamp", "speed"])
    ev = ev.join(_route_of(devices).where(F.col("route_id").isNotNull()), "deviceId")
    w = Window.partitionBy("route_id").orderBy(F.desc("speed"), F.asc("id"))
    return (ev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("route_id", "rank", "id", "deviceId", "timestamp", "speed"))


def route_daily_activity(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    """Per assigned route (NULL one group) and UTC day: vehicles, events, mean speed.

    Events are summed up per device before its route is looked up, so a busy
    device brings one row a day to the join.
    """
    daily = (keyed_events(vehicle, ["id", "deviceId", "timestamp", "speed"])
             .groupBy("deviceId", utc_date("timestamp").alias("event_date"))
             .agg(F.count(F.lit(1)).alias("events"), *_mean_parts("speed")))
    return (daily.join(_route_of(devices), "deviceId", "left").groupBy("route_id", "event_date")
            .agg(F.countDistinct("deviceId").alias("vehicles"),
                 F.sum("events").alias("events"),
                 _mean_of_parts("speed").alias("avg_speed")))


def speed_quantiles_by_route(vehicle: DataFrame, devices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per assigned route (NULL one group): approximate p50, p90 and p99 speed.

    ``percentile_approx`` keeps a mergeable sketch per group, so a route with a
    third of all events costs one sketch, not one task holding its speeds.
    """
    ev = distinct_events(vehicle.where(F.col("speed").isNotNull()), ["id", "deviceId", "speed"])
    ev = ev.join(_route_of(devices), "deviceId", "left")
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    agg = ev.groupBy("route_id").agg(F.count(F.lit(1)).alias("speeds"), q.alias("q"))
    return agg.select("route_id", "speeds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def distinct_devices_hourly(feeds: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: approximate distinct devices over all five feeds (HyperLogLog++)."""
    pairs = reduce(lambda a, b: a.unionByName(b), [
        feeds[f.name].where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        .select("deviceId", "timestamp") for f in FEEDS])
    return (pairs.groupBy(utc_hour("timestamp").alias("hour"))
            .agg(F.approx_count_distinct("deviceId", rsd).cast("double").alias("devices_estimate")))
