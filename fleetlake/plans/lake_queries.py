"""Batch jobs over a table root holding the lake, the registry and the routes.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Tables are single Parquet files
``<root>/<table>.parquet``; pass ``layout='folder'`` to read lake folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER
from ..functions.geo import with_coordinates
from ..operators import align, arrivals, convoys, density, incidents, insights, journeys, quality
from ..sources.tables import read_devices, read_feed, read_feeds, read_routes


# --- alignment -------------------------------------------------------------

def align_feeds_exact(spark: SparkSession, root: str) -> DataFrame:
    """Wide readings rebuilt by joining the five feeds on (deviceId, timestamp)."""
    return align.align_exact(read_feeds(spark, root))


def align_feeds_interval(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle events paired with weather events of the same device within two minutes."""
    return align.align_within(read_feed(spark, root, VEHICLE), read_feed(spark, root, WEATHER))


def align_feeds_window(spark: SparkSession, root: str) -> DataFrame:
    """The five feeds counted into common two-minute event-time windows per device."""
    return align.align_windows(read_feeds(spark, root))


def conditions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings, devices, mean speed and active incidents per weather condition."""
    return align.conditions_summary(read_feed(spark, root, VEHICLE), read_feed(spark, root, WEATHER),
                                    read_feed(spark, root, EMERGENCY))


def vehicle_gps_speed_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per device, vehicle speed against GPS speed for the same reading."""
    return align.speed_gap_by_device(read_feed(spark, root, VEHICLE), read_feed(spark, root, GPS))


# --- journeys ----------------------------------------------------------------

def _vdr(spark: SparkSession, root: str):
    return read_feed(spark, root, VEHICLE), read_devices(spark, root), read_routes(spark, root)


def filter_arrived(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle positions at or past their route's destination on both axes."""
    return journeys.arrived_positions(*_vdr(spark, root))


def estimate_arrival_times(spark: SparkSession, root: str) -> DataFrame:
    """Seconds to arrival for every position of the second week's journeys, by paces learnt in the first."""
    week = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (2, 9)]
    return arrivals.estimate_arrivals(*_vdr(spark, root), since=week[0], learn_until=week[1])


def location_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Numeric latitude and longitude recovered from every traffic row's location."""
    return with_coordinates(read_feed(spark, root, TRAFFIC).select("id", "location"))


def route_progress(spark: SparkSession, root: str) -> DataFrame:
    """Progress along and distance off the assigned route, per vehicle position."""
    return journeys.progress_along_route(*_vdr(spark, root))


def journey_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: span, events, furthest progress and first arrival."""
    return journeys.journey_summary(*_vdr(spark, root))


def journey_until_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's events strictly before its first arrival."""
    return journeys.until_arrival(*_vdr(spark, root))


def journey_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Driving sessions split by silences longer than fifteen minutes."""
    return journeys.sessions(read_feed(spark, root, VEHICLE))


def device_distance_travelled(spark: SparkSession, root: str) -> DataFrame:
    """Planar distance each vehicle covered between consecutive positions."""
    return journeys.distance_travelled(read_feed(spark, root, VEHICLE))


def vehicle_positions_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """All vehicles on one clock: where each was at every full minute, to replay the fleet on a map."""
    return journeys.positions_by_minute(read_feed(spark, root, VEHICLE))


def camera_passages(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive sightings of a vehicle by one camera, collapsed into passages."""
    return journeys.camera_passages(read_feed(spark, root, TRAFFIC))


def infer_device_route(spark: SparkSession, root: str) -> DataFrame:
    """The route each vehicle actually drives, checked against the registry."""
    return journeys.infer_routes(*_vdr(spark, root))


# --- quality -----------------------------------------------------------------

def reading_completeness(spark: SparkSession, root: str) -> DataFrame:
    """(deviceId, timestamp) keys missing from at least one feed."""
    return quality.reading_completeness(read_feeds(spark, root))


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """(deviceId, timestamp) keys held by more than one row of a feed."""
    return quality.duplicate_keys(read_feeds(spark, root))


def feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL counts of every column of the five lake tables."""
    return quality.null_profile(read_feeds(spark, root))


def canonical_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of the categorical columns with their canonical values."""
    return quality.canonical_categories(read_feed(spark, root, WEATHER), read_feed(spark, root, EMERGENCY))


def device_registry_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle events of unregistered devices or disagreeing with the registry."""
    return quality.registry_conformance(read_feed(spark, root, VEHICLE), read_devices(spark, root))


def daily_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct events and devices per feed and UTC event date."""
    return quality.daily_feed_counts(read_feeds(spark, root))


# --- insights ----------------------------------------------------------------

def camera_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per camera and UTC hour."""
    return insights.camera_hourly_counts(read_feed(spark, root, TRAFFIC))


def camera_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """How long vehicles stay in view of each camera per UTC day, to spot congestion."""
    return insights.camera_dwell_times(camera_passages(spark, root))


def camera_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """How long vehicles take from one camera to the next, to find slow road sections."""
    return insights.camera_travel_times(camera_passages(spark, root))


def vehicles_travelling_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of vehicles that meet at three or more cameras on one day, such as convoys."""
    return convoys.travelling_together(read_feed(spark, root, TRAFFIC))


def publish_traffic_density(spark: SparkSession, root: str) -> DataFrame:
    """An open map of where vehicles drive, without any area that fewer than five of them visited."""
    return density.traffic_density(read_feed(spark, root, VEHICLE))


def weather_by_route_hour(spark: SparkSession, root: str) -> DataFrame:
    """Weather and air quality per assigned route and UTC hour."""
    return insights.weather_by_route_hour(read_feed(spark, root, WEATHER), read_devices(spark, root))


def top_devices_by_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten vehicles with most distinct vehicle events."""
    return insights.top_devices(read_feed(spark, root, VEHICLE))


def fastest_per_route_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three fastest distinct vehicle events per assigned route."""
    return insights.fastest_per_route(read_feed(spark, root, VEHICLE), read_devices(spark, root))


def route_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active vehicles, events and mean speed per route and UTC day."""
    return insights.route_daily_activity(read_feed(spark, root, VEHICLE), read_devices(spark, root))


def approx_speed_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per route."""
    return insights.speed_quantiles_by_route(read_feed(spark, root, VEHICLE), read_devices(spark, root))


def approx_distinct_devices_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active devices per UTC hour over all feeds."""
    return insights.distinct_devices_hourly(read_feeds(spark, root))


# --- incidents ---------------------------------------------------------------

def incidents_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Incidents and reports per UTC day and incident type."""
    return incidents.by_day_and_type(read_feed(spark, root, EMERGENCY))


def incident_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Time from first Active to first Resolved report, per incident."""
    return incidents.resolution_times(read_feed(spark, root, EMERGENCY))


def incident_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Latest weather of the vehicle at or before each incident's first report."""
    return incidents.weather_asof(read_feed(spark, root, EMERGENCY), read_feed(spark, root, WEATHER))


def incident_weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per weather reading, by condition and UTC hour."""
    return incidents.rate_by_weather(read_feed(spark, root, EMERGENCY), read_feed(spark, root, WEATHER))


def incident_camera_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Camera snapshots that any vehicle recorded near an incident's time and place."""
    return incidents.camera_evidence(read_feed(spark, root, EMERGENCY), read_feed(spark, root, TRAFFIC))


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Registered vehicles absent from the lake, and what the backlog holds of them."""
    from ..operators.messages import parse_common
    from ..sources.tables import read_messages

    feeds = read_feeds(spark, root)
    seen = None
    for df in feeds.values():
        ids = df.where(F.col("deviceId").isNotNull()).select("deviceId")
        seen = ids if seen is None else seen.unionByName(ids)
    devices = read_devices(spark, root).select("deviceId", "route_id", "registered_at")
    silent = devices.join(seen.distinct(), "deviceId", "left_anti")
    backlog = (parse_common(read_messages(spark, root)).where(F.col("deviceId").isNotNull())
               .groupBy("deviceId").agg(F.count(F.lit(1)).alias("backlog_messages")))
    out = silent.join(backlog, "deviceId", "left")
    return out.select("deviceId", "route_id", "registered_at",
                      F.col("backlog_messages").isNotNull().alias("in_backlog"),
                      F.coalesce("backlog_messages", F.lit(0)).alias("backlog_messages"))
