"""The hourly overview behind a dashboard, kept up to date hour by hour.

The overview is a state table with one row per UTC hour. It is built from the
lake once; after that, new events replace only the rows of their hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rows import distinct_events
from ..functions.timefns import utc_hour
from ..streaming import state

#: What each feed adds to the overview, as SQL over its columns.
MEASURES = {
    "vehicle": {"vehicle": "deviceId", "speed": "speed"},
    "gps": {},
    "traffic": {"sighting": "1L"},
    "weather": {"air_quality": "airQualityIndex"},
    "emergency": {"incident": r"CASE WHEN lower(regexp_replace(type, r'(?U)^\s+|\s+$', '')) <> 'none' THEN incidentId END"},
}
TYPES = {"vehicle": "string", "speed": "double", "sighting": "bigint", "air_quality": "double", "incident": "string"}
NEEDED = {"vehicle": ["deviceId", "speed"], "gps": [], "traffic": [], "weather": ["airQualityIndex"], "emergency": ["type", "incidentId"]}


def measured(feeds: dict[str, DataFrame], new: bool) -> DataFrame:
    """The distinct events of all feeds with a time, as (hour, measures, new)."""
    parts = []
    for name, events in feeds.items():
        rows = distinct_events(events.where(F.col("timestamp").isNotNull()), ["id", "timestamp", *NEEDED[name]])
        parts.append(rows.select(utc_hour("timestamp").alias("hour"), F.lit(new).alias("new"),
                                 *[F.expr(MEASURES[name].get(m, "NULL")).cast(t).alias(m) for m, t in TYPES.items()]))
    return reduce(DataFrame.unionByName, parts)


def overview(rows: DataFrame) -> DataFrame:
    """One row per hour of ``measured`` rows."""
    return rows.groupBy("hour").agg(
        F.countDistinct("vehicle").alias("vehicles"), F.avg("speed").alias("avg_speed"), F.count("sighting").alias("sightings"),
        F.avg("air_quality").alias("avg_air_quality"), F.countDistinct("incident").alias("incidents"), F.max("new").alias("refreshed"))


def build(lake: DataFrame, path: str) -> None:
    """Start the overview at ``path`` from the measured rows of the lake."""
    state.upsert(overview(lake), path)


def refresh(lake: DataFrame, added: DataFrame, path: str) -> None:
    """Replace the hours that the ``added`` rows fall in; doing it again changes nothing."""
    touched = lake.join(added.select("hour").distinct(), "hour", "left_semi")
    state.upsert(overview(touched.unionByName(added)), path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The overview as it is now."""
    return state.current_state(spark, path, ["hour"])
