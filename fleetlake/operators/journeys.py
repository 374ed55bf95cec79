"""Journeys: where each vehicle is along its assigned route, and how it moves.

Vehicles report positions as JSON array text; the registry (``devices``)
assigns each vehicle a straight route (``routes``). Per-vehicle sequential
logic (sessions, camera passages, distance between consecutive positions)
runs through :mod:`.sequences`, which splits a busy vehicle over hourly
buckets instead of sending all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import ROUTE_COLUMNS, coordinates, has_arrived, route_progress, segment_distance, step_length
from ..functions.rows import distinct_events, keyed_events
from ..functions.timefns import MICROS_PER_HOUR, MICROS_PER_SECOND, bucket_of
from .sequences import B, bucketed, consecutive_pairs, run_partials, with_previous

SESSION_GAP_SECONDS = 15 * 60


def device_routes(devices: DataFrame, routes: DataFrame) -> DataFrame:
    """deviceId with its route_id and route geometry (NULL when unknown)."""
    return devices.select("deviceId", "route_id").join(routes.select("route_id", *ROUTE_COLUMNS), "route_id", "left")


def with_route(events: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    """Add route_id and route geometry of each event's device (left join)."""
    return events.join(device_routes(devices, routes), "deviceId", "left")


def positioned(events: DataFrame) -> DataFrame:
    lat, lon = coordinates("location")
    return events.withColumn("latitude", lat).withColumn("longitude", lon)


def arrived_positions(vehicle: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct vehicle rows at or past their route's destination on both axes."""
    ev = positioned(distinct_events(vehicle, ["id", "deviceId", "timestamp", "location"]))
    ev = with_route(ev, devices, routes)
    return ev.where(has_arrived()).select("id", "deviceId", "timestamp", "latitude", "longitude", "route_id")


def progress_along_route(vehicle: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    """Progress along, and distance off, the assigned route for each distinct vehicle row."""
    ev = with_route(positioned(distinct_events(vehicle, ["id", "deviceId", "timestamp", "location"])), devices, routes)
    progress, off = route_progress()
    return ev.select("id", "deviceId", "timestamp", "route_id", progress.alias("progress"), off.alias("off_route"))


def _journey_events(vehicle: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    ev = positioned(keyed_events(vehicle, ["id", "deviceId", "timestamp", "location"]))
    ev = with_route(ev, devices, routes)
    progress, _ = route_progress()
    return ev.select("id", "deviceId", "timestamp", progress.alias("progress"), has_arrived().alias("arrived"))


def _first_arrivals(events: DataFrame) -> DataFrame:
    """Per device, (timestamp, id) of its first arrived row; partial aggregation
    keeps a busy device from landing in one task."""
    return (events.where("arrived").groupBy("deviceId")
            .agg(F.min(F.struct("timestamp", "id")).alias("first_arrival")))


def _before(first: str = "first_arrival"):
    """True for rows strictly before the device's first arrival (or with none)."""
    return F.col(first).isNull() | (F.struct("timestamp", "id") < F.col(first))


def journey_summary(vehicle: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    """Per device: time span, events, furthest progress and first arrival."""
    ev = _journey_events(vehicle, devices, routes)
    joined = ev.join(_first_arrivals(ev), "deviceId", "left")
    return (joined.groupBy("deviceId")
            .agg(F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"),
                 F.max("progress").alias("max_progress"),
                 F.first(F.col("first_arrival")["timestamp"], ignorenulls=True).alias("arrived_at"),
                 F.count_if(_before()).alias("events_before_arrival")))


def until_arrival(vehicle: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    """Each device's events strictly before its first arrival, in (timestamp, id)
    order; devices that never arrive keep every event."""
    ev = _journey_events(vehicle, devices, routes)
    return ev.join(_first_arrivals(ev), "deviceId", "left").where(_before()).select("id", "deviceId", "timestamp")


def _dedupe_columns(columns: list[str], key: str = "deviceId") -> list[str]:
    """Columns that identify a distinct row within a device: copies share an
    id, and rows without one are told apart by their values."""
    return [c for c in columns if c != key]


def sessions(vehicle: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
             bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Driving sessions per device: a new session starts at a device's first row
    and after every silence longer than ``gap_seconds``.

    Runs are numbered inside (device, hour) partitions and stitched across
    hours through per-hour summaries, then each session's pieces are merged.
    """
    cols = ["id", "deviceId", "timestamp", "speed"]
    ev = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(*cols)
    ev = bucketed(ev, ["deviceId"], bucket_of("timestamp", bucket_micros), _dedupe_columns(cols))
    gap = gap_seconds * 1_000_000

    def breaks(prev, cur):
        return (F.unix_micros(cur["timestamp"]) - F.unix_micros(prev["timestamp"])) > gap

    pieces = run_partials(ev, ["deviceId"], ["timestamp", "id"], ["timestamp"], breaks, [
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("n"),
        F.sum("speed").alias("speed_sum"), F.count("speed").alias("speed_n")])
    return (pieces.groupBy("deviceId", "run")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("n").alias("events"), (F.sum("speed_sum") / F.sum("speed_n")).alias("avg_speed"))
            .select("deviceId", "session_start", "session_end", "events", "avg_speed"))


def distance_travelled(vehicle: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Planar distance each device covered between consecutive positions.

    Steps inside an hour are summed in the (device, hour) window; the step
    across each hour border is taken between per-hour summaries.
    """
    cols = ["id", "deviceId", "timestamp", "location"]
    ev = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(*cols)
    ev = positioned(ev).where(F.col("latitude").isNotNull())
    ev = bucketed(ev, ["deviceId"], bucket_of("timestamp", bucket_micros), _dedupe_columns(cols))

    def step(prev, cur):
        return step_length(cur["latitude"], cur["longitude"], prev["latitude"], prev["longitude"])

    steps = consecutive_pairs(ev, ["deviceId"], ["timestamp", "id"], ["latitude", "longitude"], step)
    spans = ev.groupBy("deviceId").agg(F.count(F.lit(1)).alias("positions"),
                                       F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return spans.join(steps, "deviceId").select("deviceId", "positions", F.col("steps_sum").alias("distance_deg"),
                                                "first_ts", "last_ts")


def camera_passages(traffic: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Runs of consecutive sightings of a device by the same camera."""
    cols = ["id", "deviceId", "cameraId", "timestamp"]
    ev = traffic.where(F.col("deviceId").isNotNull() & F.col("cameraId").isNotNull()
                       & F.col("timestamp").isNotNull()).select(*cols)
    ev = bucketed(ev, ["deviceId"], bucket_of("timestamp", bucket_micros), _dedupe_columns(cols))

    def breaks(prev, cur):
        return cur["cameraId"] != prev["cameraId"]

    pieces = run_partials(ev, ["deviceId"], ["timestamp", "id"], ["cameraId"], breaks, [
        F.first("cameraId").alias("camera"), F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("n")], run="seq")
    return (pieces.groupBy("deviceId", "seq")
            .agg(F.first("camera").alias("cameraId"), F.min("start").alias("first_ts"),
                 F.max("end").alias("last_ts"), F.sum("n").alias("sightings"))
            .select("deviceId", F.col("seq").cast("int").alias("seq"), "cameraId", "first_ts", "last_ts",
                    "sightings"))


def infer_routes(vehicle: DataFrame, devices: DataFrame, routes: DataFrame) -> DataFrame:
    """Per device, the candidate route with the least mean distance from its
    positions (projection clamped to the segment; loop routes excluded; ties
    to the lower route_id).

    Only routes near a device's mean position are scored against its events.
    The mean distance to a route is at least the distance from the mean
    position, and exceeds it by no more than the standard deviation of the
    positions; a route that is further off than the nearest one's upper bound
    cannot win.
    """
    ev = positioned(distinct_events(vehicle.where(F.col("deviceId").isNotNull()), ["id", "deviceId", "location"]))
    ev = ev.where(F.col("latitude").isNotNull()).select("deviceId", "latitude", "longitude")
    centres = ev.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("positions"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"),
        F.sqrt(F.var_pop("latitude") + F.var_pop("longitude")).alias("spread"))
    listed = (routes.where((F.col("dest_lat") != F.col("origin_lat")) | (F.col("dest_lon") != F.col("origin_lon")))
              .agg(F.collect_list(F.struct("route_id", *ROUTE_COLUMNS)).alias("routes")))  # one row

    def distance(lat, lon, route):
        return segment_distance(lat, lon, *[route[c] for c in ROUTE_COLUMNS])

    scored = F.transform("routes", lambda r: F.struct(distance(F.col("lat"), F.col("lon"), r).alias("off"), r.alias("route")))
    near = (centres.crossJoin(listed).select("deviceId", "spread", scored.alias("scored"))
            .withColumn("limit", F.array_min("scored")["off"] + F.col("spread") + 1e-6)
            .select("deviceId", F.explode(F.filter("scored", lambda s: s["off"] <= F.col("limit"))["route"]).alias("route")))
    means = (ev.join(near, "deviceId").groupBy("deviceId", F.col("route.route_id").alias("route_id"))
             .agg(F.avg(distance(F.col("latitude"), F.col("longitude"), F.col("route"))).alias("mean")))
    best = means.groupBy("deviceId").agg(F.min(F.struct("mean", "route_id")).alias("best"))
    reg = devices.select("deviceId", F.col("route_id").alias("registered_route"))
    out = centres.select("deviceId", "positions").join(best, "deviceId", "left").join(reg, "deviceId", "left")
    return out.select("deviceId", "positions", "registered_route",
                      F.col("best.route_id").alias("best_route"),
                      F.col("best.mean").alias("best_mean_distance"),
                      (F.col("registered_route") == F.col("best.route_id")).alias("agrees"))


def positions_by_minute(vehicle: DataFrame, break_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Where each vehicle was at every full UTC minute, on the straight line between its reports.

    ``gap_seconds`` is the time between the reports before and after the
    minute, 0 for a report on the minute itself. Silences longer than
    ``break_seconds`` are breaks in driving and are not filled. Of several
    reports with one timestamp, that with the greatest id counts.
    """
    ev = positioned(keyed_events(vehicle, ["id", "deviceId", "timestamp", "location"])).where(
        F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    ev = (bucketed(ev, ["deviceId"], bucket_of("timestamp", MICROS_PER_HOUR)).groupBy("deviceId", B, "timestamp")
          .agg(F.max(F.struct("id", "latitude", "longitude")).alias("at"))
          .select("deviceId", B, F.unix_micros("timestamp").alias("t"), "at.latitude", "at.longitude"))
    ev = with_previous(ev, ["deviceId"], ["t"], ["t", "latitude", "longitude"])
    minute = 60 * MICROS_PER_SECOND
    gap = F.col("t") - F.col("prev_t")
    # The minutes after the report before, up to this one; after a break only this one's own.
    since = F.when(gap <= break_seconds * MICROS_PER_SECOND, F.col("prev_t")).otherwise(F.col("t") - 1)
    first, last = F.floor(since / minute) + 1, F.floor(F.col("t") / minute)
    at = F.explode(F.when(first <= last, F.sequence(first, last)))
    ev = ev.withColumn("gap", gap).withColumn("at", at).withColumn("at", F.col("at") * minute)
    exact = F.col("at") == F.col("t")
    share = (F.col("at") - F.col("prev_t")) / F.col("gap")

    def between(name: str):
        before = F.col(f"prev_{name}")
        return F.when(exact, F.col(name)).otherwise(before + (F.col(name) - before) * share).alias(name)

    return ev.select("deviceId", F.timestamp_micros("at").alias("minute"), between("latitude"), between("longitude"),
                     F.when(exact, 0.0).otherwise(F.col("gap") / MICROS_PER_SECOND).alias("gap_seconds"))
