"""Incidents reported on the emergency feed.

A real incident keeps one incidentId over several consecutive reports of a
device; the text 'None' in ``type`` marks a reading without an incident and is
never counted as one. A report whose type is missing (NULL) still belongs to
its incident; only the day-and-type counts, which group by type, need one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import step_length, with_coordinates
from ..functions.rows import distinct_events, keyed_events
from ..functions.timefns import MICROS_PER_SECOND, bucket_of, seconds_between, utc_date, utc_hour
from .quality import CATEGORIES, canonical


def _not_none_text():
    """Rows whose type is not exactly the text 'None' (a NULL type is kept)."""
    return ~F.col("type").eqNullSafe("None")


def _is_incident():
    """Rows with a type that names an incident: non-NULL and not 'None'."""
    return F.col("type").isNotNull() & _not_none_text()


def by_day_and_type(emergency: DataFrame) -> DataFrame:
    """Per UTC day and incident type (text as stored): incidents, reports,
    active reports and devices."""
    ev = distinct_events(emergency.where(F.col("timestamp").isNotNull() & _is_incident()),
                         ["id", "deviceId", "incidentId", "type", "timestamp", "status"])
    return (ev.groupBy(utc_date("timestamp").alias("event_date"), "type")
            .agg(F.countDistinct("incidentId").alias("incidents"),
                 F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("status") == "Active").alias("active_reports"),
                 F.countDistinct("deviceId").alias("devices")))


def resolution_times(emergency: DataFrame) -> DataFrame:
    """Per incident: first Active and first Resolved report and the time between."""
    ev = distinct_events(emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull()
                                         & _not_none_text()),
                         ["id", "deviceId", "incidentId", "type", "timestamp", "status"])
    agg = (ev.groupBy("incidentId")
           .agg(F.min(F.struct("timestamp", "id", "deviceId", "type")).alias("first"),
                F.min(F.when(F.col("status") == "Active", F.col("timestamp"))).alias("first_active"),
                F.min(F.when(F.col("status") == "Resolved", F.col("timestamp"))).alias("first_resolved"),
                F.count(F.lit(1)).alias("reports")))
    return agg.select("incidentId", F.col("first.deviceId").alias("deviceId"), F.col("first.type").alias("type"),
                      "first_active", "first_resolved",
                      seconds_between("first_resolved", "first_active").alias("resolution_seconds"), "reports")


def first_reports(emergency: DataFrame) -> DataFrame:
    """Each incident's first report: least (timestamp, id)."""
    ev = distinct_events(emergency.where(F.col("incidentId").isNotNull() & F.col("deviceId").isNotNull()
                                         & F.col("timestamp").isNotNull() & _not_none_text()),
                         ["id", "deviceId", "incidentId", "type", "timestamp"])
    first = ev.groupBy("incidentId").agg(F.min(F.struct("timestamp", "id", "deviceId", "type")).alias("f"))
    return first.select("incidentId", F.col("f.deviceId").alias("deviceId"), F.col("f.type").alias("type"),
                        F.col("f.timestamp").alias("reported_at"))


def weather_asof(emergency: DataFrame, weather: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Each incident with the latest weather its device reported at or before
    the first report, no more than ``within_seconds`` earlier.

    An as-of join expressed as an equi-join on (deviceId, time bucket) plus a
    range filter: each weather row is offered to the two buckets its window can
    reach, then the latest candidate per incident wins in a partial aggregate.
    """
    width = within_seconds * MICROS_PER_SECOND
    inc = first_reports(emergency).withColumn("bucket", bucket_of("reported_at", width))
    w = (distinct_events(weather.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()),
                         ["id", "deviceId", "timestamp", "weatherCondition", "temperature"])
         .select(F.col("deviceId").alias("w_device"), F.col("id").alias("weather_id"),
                 F.col("timestamp").alias("weather_ts"), "weatherCondition", "temperature",
                 F.explode(F.array(bucket_of("timestamp", width), bucket_of("timestamp", width) + 1)).alias("w_bucket")))
    cond = ((inc.deviceId == w.w_device) & (inc.bucket == w.w_bucket) & (w.weather_ts <= inc.reported_at)
            & (w.weather_ts >= inc.reported_at - F.expr(f"INTERVAL {within_seconds} SECONDS")))
    pairs = inc.join(w, cond, "left")
    best = (pairs.groupBy("incidentId", "deviceId", "type", "reported_at")
            .agg(F.max(F.struct("weather_ts", "weather_id", "weatherCondition", "temperature")).alias("m")))
    return best.select("incidentId", "deviceId", "type", "reported_at",
                       F.col("m.weather_id").alias("weather_id"), F.col("m.weather_ts").alias("weather_ts"),
                       F.col("m.weatherCondition").alias("weatherCondition"),
                       F.col("m.temperature").alias("temperature"))


def rate_by_weather(emergency: DataFrame, weather: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Per weather condition (unknown ones are NULL) and UTC hour: readings and
    the incidents that began during one of them.

    An incident belongs to the latest reading of its device at or before its
    first report, if that is not older than ``within_seconds``. Readings and
    incidents are stacked and counted together, so no group meets another.
    """
    kind = F.lower(F.regexp_replace("type", r"(?U)^\s+|\s+$", ""))
    begun = weather_asof(emergency.where(kind != "none"), weather, within_seconds).where(F.col("weather_ts").isNotNull())
    readings = keyed_events(weather, ["id", "deviceId", "timestamp", "weatherCondition"])

    def counted(rows: DataFrame, at: str, readings: int, incidents: int) -> DataFrame:
        return rows.select(canonical(F.col("weatherCondition"), CATEGORIES["weather", "weatherCondition"]).alias("weatherCondition"),
                           utc_hour(at).alias("hour"), F.lit(readings).alias("readings"), F.lit(incidents).alias("incidents"))

    return (counted(readings, "timestamp", 1, 0).unionByName(counted(begun, "weather_ts", 0, 1))
            .groupBy("weatherCondition", "hour").agg(F.sum("readings").alias("readings"), F.sum("incidents").alias("incidents"))
            .withColumn("incident_rate", F.col("incidents") / F.col("readings")))


def camera_evidence(emergency: DataFrame, traffic: DataFrame, within_seconds: int = 300,
                    within_degrees: float = 0.01) -> DataFrame:
    """Each incident with the camera snapshots taken near its first report, by
    any vehicle: at most ``within_seconds`` and ``within_degrees`` away.

    Time and place are cut into cells twice as wide as the reach. A sighting
    lies in one cell and an incident asks the few cells that it can reach, so
    the range join is an equi-join on cells with an exact check after it.
    """
    kind = F.lower(F.regexp_replace("type", r"(?U)^\s+|\s+$", ""))
    placed = with_coordinates(emergency.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & (kind != "none")))
    first = (placed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy("incidentId").agg(F.min(F.struct("timestamp", "id", "latitude", "longitude")).alias("f"))
             .select("incidentId", F.col("f.timestamp").alias("reported_at"),
                     F.col("f.latitude").alias("at_lat"), F.col("f.longitude").alias("at_lon")))
    seen = distinct_events(traffic.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & (F.col("snapshot") != "")),
                           ["id", "deviceId", "cameraId", "timestamp", "location"])
    seen = with_coordinates(seen).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())

    micros = within_seconds * MICROS_PER_SECOND
    reach = within_degrees * (1 + 1e-6)  # rounding must not put a match at the bound outside the cells
    for cell, at, own, r in (("t", F.unix_micros("reported_at"), F.unix_micros("timestamp"), micros),
                             ("y", F.col("at_lat"), F.col("latitude"), reach),
                             ("x", F.col("at_lon"), F.col("longitude"), reach)):
        first = first.withColumn(cell, F.explode(F.sequence(F.floor((at - r) / (2 * r)), F.floor((at + r) / (2 * r)))))
        seen = seen.withColumn(cell, F.floor(own / (2 * r)))
    apart = F.abs(F.unix_micros("timestamp") - F.unix_micros("reported_at"))
    return (first.join(seen, ["t", "y", "x"]).where(apart <= micros)
            .withColumn("distance_deg", step_length(*map(F.col, ("latitude", "longitude", "at_lat", "at_lon"))))
            .where(F.col("distance_deg") <= within_degrees)
            .select("incidentId", F.col("id").alias("sighting_id"), "cameraId", "deviceId", "reported_at",
                    F.col("timestamp").alias("sighted_at"), "distance_deg"))


def latest_status(reports: DataFrame, with_first_ts: bool = True) -> DataFrame:
    """Current state of every incident from its reports (lake rows and decoded
    messages alike): values of the latest report by (timestamp, id), NULL id
    lowest, and the number of distinct report ids. Repeated landings and
    redeliveries carry the same id and change nothing."""
    ev = reports.where(F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & _not_none_text())
    aggs = [F.max(F.struct("timestamp", "id", "deviceId", "type", "status")).alias("last"),
            F.countDistinct("id").alias("reports")]
    if with_first_ts:
        aggs.append(F.min("timestamp").alias("first_ts"))
    agg = ev.groupBy("incidentId").agg(*aggs)
    cols = ["incidentId", F.col("last.deviceId").alias("deviceId"), F.col("last.type").alias("type"),
            F.col("last.status").alias("status"), F.col("last.timestamp").alias("last_ts")]
    if with_first_ts:
        cols.append("first_ts")
    return agg.select(*cols, "reports")
