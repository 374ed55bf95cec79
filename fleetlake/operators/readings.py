"""Wide readings: one row holding the five feed events of one device and time.

``fan_out`` is the producer side at scale: it splits every reading into one
keyed JSON message per feed topic in a single pass (one ``inline`` of five
structs), ready for any transport. ``conditions_by_weather`` is the flagship
summary computed directly on readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER, Feed
from ..functions.payloads import ENCODE_OPTIONS

# Vehicle class assumed by the producer when a reading has none.
DEFAULT_VEHICLE_TYPE = "private"


def _event(feed: Feed) -> list:
    """Expressions for a feed event's fields, taken from reading columns."""
    key = F.concat(F.lit(f"{feed.name}-"), F.col("readingId").cast("string"))
    location = F.array(F.col("latitude"), F.col("longitude"))
    source = {
        "id": key,
        "location": location,
        "speed": F.col("gpsSpeed") if feed is GPS else F.col("speed"),
        "vehicleType": F.coalesce(F.col("vehicleType"), F.lit(DEFAULT_VEHICLE_TYPE)),
    }
    return [source.get(c, F.col(c)).alias(c) for c in feed.columns]


def fan_out(readings: DataFrame) -> DataFrame:
    """Five messages per reading: (topic, key, value) with key '<feed>-<readingId>'
    and value the JSON object of that feed's fields (NULLs written, location
    as [latitude, longitude], timestamps ISO-8601 with microseconds, no zone)."""
    messages = []
    for feed in (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY):
        fields = _event(feed)
        messages.append(F.struct(
            F.lit(feed.topic).alias("topic"),
            F.concat(F.lit(f"{feed.name}-"), F.col("readingId").cast("string")).alias("key"),
            F.to_json(F.struct(*fields), ENCODE_OPTIONS).alias("value")))
    return readings.select(F.inline(F.array(*messages)))


def conditions_by_weather(readings: DataFrame) -> DataFrame:
    """Per weather condition: readings, devices, mean speed and active incidents.

    Speeds are summed exactly as DECIMAL(18,2) before dividing, so the mean
    does not depend on how partitions are combined.
    """
    active = (F.col("status") == "Active") & (F.col("type") != "None")
    agg = (readings.groupBy("weatherCondition")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.countDistinct("deviceId").alias("devices"),
                F.sum(F.col("speed").cast("decimal(18,2)")).alias("speed_sum"),
                F.count("speed").alias("speed_n"),
                F.count_if(active).alias("active_incidents")))
    return agg.select("weatherCondition", "readings", "devices",
                      F.round(F.col("speed_sum").cast("double") / F.col("speed_n"), 6).alias("avg_speed"),
                      "active_incidents")
