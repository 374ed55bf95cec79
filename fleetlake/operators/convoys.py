"""Vehicles that pass the same traffic cameras shortly after one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import MICROS_PER_SECOND, bucket_of, utc_date

WHITE_SPACE = " \t\n\v\f\r"


def travelling_together(traffic: DataFrame, apart_seconds: int = 5 * 60, least_cameras: int = 3) -> DataFrame:
    """Pairs of vehicles that meet at ``least_cameras`` or more cameras on one UTC date.

    Two vehicles meet when a camera sights both at most ``apart_seconds`` apart;
    the earlier sighting gives time and date. Device ids are compared without
    case and surrounding white space. Returns ``vehicle_a``, ``vehicle_b``,
    ``event_date``, the number of ``cameras``, ``first_met`` and ``last_met``.

    Sightings meet by camera and time slot, so a busy camera is spread over its
    slots. Within a slot, a vehicle seen many times (one that waits at the
    camera, or a repeated landing) is one row that lists its times.
    """
    width = apart_seconds * MICROS_PER_SECOND
    seen = traffic.select(F.lower(F.btrim("deviceId", F.lit(WHITE_SPACE))).alias("vehicle"), "cameraId", "timestamp").dropna()
    slots = (seen.groupBy("cameraId", bucket_of("timestamp", width).alias("slot"), "vehicle")
             .agg(F.sort_array(F.collect_set(F.unix_micros("timestamp"))).alias("times")))
    # Later sightings within reach lie in the same slot or the next.
    early = slots.select("cameraId", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"), F.col("vehicle").alias("early"), F.col("times").alias("early_times"))
    late = slots.select("cameraId", "slot", F.col("vehicle").alias("late"), F.col("times").alias("late_times"))
    met = early.join(late, ["cameraId", "slot"]).where("early <> late").select(
        "cameraId", F.least("early", "late").alias("vehicle_a"), F.greatest("early", "late").alias("vehicle_b"),
        F.explode(F.filter("early_times", lambda a: F.exists("late_times", lambda b: (b >= a) & (b - a <= width)))).alias("at"))
    met = met.withColumn("at", F.timestamp_micros("at"))
    by_camera = met.groupBy("vehicle_a", "vehicle_b", utc_date("at").alias("event_date"), "cameraId").agg(F.min("at").alias("first_met"), F.max("at").alias("last_met"))
    return (by_camera.groupBy("vehicle_a", "vehicle_b", "event_date")
            .agg(F.count("*").alias("cameras"), F.min("first_met").alias("first_met"), F.max("last_met").alias("last_met"))
            .where(F.col("cameras") >= least_cameras))
