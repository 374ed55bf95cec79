"""Small hourly summaries from which any longer period is answered.

An hour's row holds counts and two mergeable sketches, of the vehicles and of
the speeds. Its size is bounded however many events the hour has, so a year is
answered from under nine thousand rows, without reading an event again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import utc_date, utc_hour

#: Sizes of the sketches (log2 of the number of registers; items kept a level): about 2% and 0.5% error.
DEVICE_REGISTERS, SPEED_ITEMS = 12, 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_hours(vehicle: DataFrame) -> DataFrame:
    """One row for each UTC hour with vehicle events; repeated landings count once."""
    events = vehicle.where("deviceId IS NOT NULL AND timestamp IS NOT NULL").distinct()
    return events.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count("*").alias("events"), F.count("speed").alias("speeds"),
        F.hll_sketch_agg("deviceId", F.lit(DEVICE_REGISTERS)).alias("devices"), F.kll_sketch_agg_double("speed", F.lit(SPEED_ITEMS)).alias("speed"))


def _periods() -> Column:
    day = utc_date("hour")
    week = F.date_sub(day, F.weekday(day))
    return F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in
                     (("day", day), ("week", week), ("all", F.lit(None).cast("date")))])


def answer_periods(hours: DataFrame) -> DataFrame:
    """For each UTC day, week from Monday and all time: events, estimated vehicles and speed percentiles, from the summaries."""
    rows = hours.select("*", F.explode(_periods()).alias("of")).groupBy("of.period", "of.start").agg(
        F.min("hour").alias("first"), F.sum("events").alias("events"), F.sum("speeds").alias("speeds"),
        F.hll_union_agg("devices").alias("devices"), F.kll_merge_agg_double("speed").alias("speed"))
    return rows.select(
        "period", F.coalesce("start", utc_date("first")).alias("starts_on"), "events", "speeds",
        F.hll_sketch_estimate("devices").cast("double").alias("devices_estimate"),
        *[F.when(F.col("speeds") > 0, F.kll_sketch_get_quantile_double("speed", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
