"""Time alignment of the five feeds.

The producer stamps the five events of one reading alike, but they reach the
lake at different times and through different topics. These operators put
readings back together:

* ``align_exact``: equi-join on (deviceId, timestamp);
* ``align_within``: vehicle events paired with weather events of the same
  device stamped within a tolerance (a range join);
* ``align_windows``: every feed counted into common event-time windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import FEEDS, Feed
from ..functions.timefns import MICROS_PER_SECOND, bucket_of, seconds_between

KEY = ["deviceId", "timestamp"]


def keyed_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows with non-NULL deviceId and timestamp, hash-partitioned by
    (deviceId, timestamp).

    Copies of a landing share their id and therefore their key, so the rows
    are deduplicated inside the partitioning the alignment join needs: one
    shuffle per feed serves both the deduplication and the join, and the
    deduplication is a hash aggregate over the projected columns.
    """
    cols = list(dict.fromkeys([*KEY, "id", *columns]))
    return (df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
            .select(*cols)
            .repartition(*KEY)
            .distinct())


def prefixed(df: DataFrame, feed: Feed) -> DataFrame:
    """A feed's columns other than the key, renamed ``<feed>_<column>``."""
    return df.select(*KEY, *[F.col(c).alias(f"{feed.name}_{c}") for c in feed.columns if c not in KEY])


def align_exact(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rebuild wide readings: inner join of all five feeds on (deviceId, timestamp).

    A key held by several rows of a feed multiplies; a key missing from any
    feed gives no row.
    """
    parts = [prefixed(keyed_distinct(feeds[f.name], f.columns), f) for f in FEEDS]
    return reduce(lambda left, right: left.join(right, KEY, "inner"), parts)


def align_within(vehicle: DataFrame, weather: DataFrame, tolerance_seconds: int = 120) -> DataFrame:
    """Each vehicle event with every weather event of the same device stamped
    within ``tolerance_seconds`` (bounds inclusive), plus unmatched vehicle
    events once with NULL weather columns.

    The range join runs as an equi-join on (deviceId, time bucket): weather
    rows are copied into the neighbouring buckets their window can reach, so
    each candidate pair meets in exactly one bucket and a busy device is spread
    over many buckets instead of one task. Repeated landings share their
    bucket, so one shuffle per side serves both their removal and the join.
    """
    width = tolerance_seconds * MICROS_PER_SECOND
    keyed = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    v = (vehicle.where(keyed)
         .select("deviceId", F.col("id").alias("vehicle_id"), F.col("timestamp").alias("vehicle_timestamp"),
                 "speed", bucket_of("timestamp", width).alias("bucket"))
         .repartition("deviceId", "bucket").distinct())
    w = (weather.where(keyed)
         .select(F.col("deviceId").alias("w_device"), F.col("id").alias("weather_id"),
                 F.col("timestamp").alias("weather_timestamp"), "temperature", "weatherCondition",
                 F.explode(F.array(*[bucket_of("timestamp", width) + d for d in (-1, 0, 1)])).alias("w_bucket"))
         .repartition("w_device", "w_bucket").distinct())
    lo = F.col("vehicle_timestamp") - F.expr(f"INTERVAL {tolerance_seconds} SECONDS")
    hi = F.col("vehicle_timestamp") + F.expr(f"INTERVAL {tolerance_seconds} SECONDS")
    cond = ((v.deviceId == w.w_device) & (v.bucket == w.w_bucket)
            & (w.weather_timestamp >= lo) & (w.weather_timestamp <= hi))
    joined = v.join(w, cond, "left")
    return joined.select(
        "deviceId", "vehicle_id", "vehicle_timestamp", "speed", "weather_id", "weather_timestamp",
        "temperature", "weatherCondition",
        seconds_between("weather_timestamp", "vehicle_timestamp").alias("lag_seconds"))


# The value reported from each feed's latest row in a window.
WINDOW_LATEST = {"vehicle": "speed", "weather": "weatherCondition", "emergency": "status"}


def align_windows(feeds: dict[str, DataFrame], duration_seconds: int = 120) -> DataFrame:
    """Per device and epoch-aligned half-open window: each feed's event count
    and the latest vehicle speed, weather condition and emergency status
    (latest = greatest (timestamp, id); the value as stored, NULL included).

    The feeds are stacked into one frame and partitioned once by (deviceId,
    window): copies of an event fall in the same window, so deduplication and
    the window aggregate share that single shuffle.
    """
    width = duration_seconds * MICROS_PER_SECOND
    parts = []
    for f in FEEDS:
        value = WINDOW_LATEST.get(f.name)
        rows = feeds[f.name].where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        cols = [F.lit(f.name).alias("feed"), F.col("deviceId"), bucket_of("timestamp", width).alias("w"),
                F.col("timestamp"), F.col("id")]
        for name, column in WINDOW_LATEST.items():
            cols.append((F.col(column) if name == f.name else F.lit(None).cast(_value_type(name))).alias(column))
        parts.append(rows.select(*cols))
    stacked = reduce(lambda a, b: a.unionByName(b), parts).repartition("deviceId", "w").distinct()
    agg = [F.count_if(F.col("feed") == f.name).alias(f"{f.name}_events") for f in FEEDS]
    for name, column in WINDOW_LATEST.items():
        latest = F.when(F.col("feed") == name, F.struct(F.col("timestamp").alias("ts"), F.col("id"),
                                                       F.col(column).alias("v")))
        agg.append(F.max(latest)["v"].alias(f"last_{column}"))
    out = stacked.groupBy("deviceId", "w").agg(*agg)
    start_ts = F.timestamp_micros(F.col("w") * F.lit(width))
    return out.select("deviceId", start_ts.alias("window_start"),
                      (start_ts + F.expr(f"INTERVAL {duration_seconds} SECONDS")).alias("window_end"),
                      *[f"{f.name}_events" for f in FEEDS], *[f"last_{v}" for v in WINDOW_LATEST.values()])


def _value_type(feed_name: str) -> str:
    from ..feeds import BY_NAME
    return BY_NAME[feed_name].field_type(WINDOW_LATEST[feed_name])


def conditions_summary(vehicle: DataFrame, weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Per weather condition (as stored, NULL one group): joined readings,
    distinct devices, mean vehicle speed (6 decimals) and active incidents.

    Vehicle, weather and emergency events of the same (deviceId, timestamp)
    are joined exactly; repeated keys multiply.
    """
    v = keyed_distinct(vehicle, ["speed"])
    w = keyed_distinct(weather, ["weatherCondition"])
    e = keyed_distinct(emergency, ["status", "type"])
    joined = v.select(*KEY, "speed").join(w.select(*KEY, "weatherCondition"), KEY).join(
        e.select(*KEY, "status", "type"), KEY)
    active = (F.col("status") == "Active") & F.col("type").isNotNull() & (F.col("type") != "None")
    return (joined.groupBy("weatherCondition")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("deviceId").alias("devices"),
                 exact_mean(F.col("speed")).alias("avg_speed"),
                 F.count_if(active).alias("active_incidents")))


def exact_mean(value, places: int = 6):
    """Mean of the non-NULL values, rounded to ``places`` decimals.

    Values are summed as decimals, so the result does not depend on the order
    in which partitions are combined.
    """
    return F.round(F.avg(value.cast("decimal(28,9)")).cast("double"), places)


def speed_gap_by_device(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Per device: vehicle and GPS speed of the same reading compared."""
    v = keyed_distinct(vehicle, ["speed"]).select(*KEY, F.col("speed").alias("vs"))
    g = keyed_distinct(gps, ["speed"]).select(*KEY, F.col("speed").alias("gs"))
    gap = F.abs(F.col("vs") - F.col("gs"))
    return (v.join(g, KEY).groupBy("deviceId")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count(gap).alias("compared"),
                 F.avg(gap).alias("avg_abs_gap"),
                 F.max(gap).alias("max_abs_gap")))
