"""How long vehicles still need to the destination of their route.

A vehicle keeps its pace: the seconds it takes for a whole route hardly change
along the way, but differ between vehicles. So the time left is the part of the
route ahead times the vehicle's own pace since its first position. Near the
start that is hardly known, and the usual pace of the route, learnt from past
journeys, stands in for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import has_arrived, route_progress
from ..functions.rows import keyed_events
from ..functions.timefns import seconds_between
from .journeys import positioned, with_route

#: The usual pace counts as much as this part of a route driven at the vehicle's own pace.
PRIOR_WEIGHT = 0.03
#: Seconds for a whole route where no past journey tells.
UNKNOWN_PACE = 3 * 3600.0


def journey_positions(vehicle: DataFrame, devices: DataFrame, routes: DataFrame, since: dt.datetime) -> DataFrame:
    """Positions stamped ``since`` or later of vehicles with a route that leads
    somewhere: progress along it, and whether the destination is reached."""
    events = keyed_events(vehicle.where(F.col("id").isNotNull() & (F.col("timestamp") >= F.lit(since))),
                          ["id", "deviceId", "timestamp", "location"])
    progress, _ = route_progress()
    return (with_route(positioned(events), devices, routes)
            .select("id", "deviceId", "timestamp", "route_id", progress.alias("progress"), has_arrived().alias("arrived"))
            .where(F.col("progress").isNotNull()))


def _journeys(positions: DataFrame) -> DataFrame:
    """Per device its first position, its last one, and the first at the destination."""
    at = F.struct("timestamp", "id", "progress")
    return (positions.groupBy("deviceId", "route_id")
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.min(F.when(F.col("arrived"), at)).alias("arrival")))


def usual_paces(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """(route_id, usual_pace): seconds for a whole route, from all journeys on it
    up to their arrival or last position; a route without any gets the mean of all."""
    end = F.coalesce("arrival", "last")
    driven = (_journeys(positions)
              .select("route_id", seconds_between(end["timestamp"], F.col("first.timestamp")).alias("seconds"),
                      (end["progress"] - F.col("first.progress")).alias("part"))
              .where((F.col("part") > 0) & (F.col("seconds") > 0)))
    pace: Column = F.sum("seconds") / F.sum("part")
    known = driven.groupBy("route_id").agg(pace.alias("own"))
    return (routes.select("route_id").join(known, "route_id", "left")
            .select("route_id", F.coalesce("own", driven.agg(pace).scalar(), F.lit(UNKNOWN_PACE)).alias("usual_pace")))


def estimate_arrivals(vehicle: DataFrame, devices: DataFrame, routes: DataFrame,
                      since: dt.datetime, learn_until: dt.datetime) -> DataFrame:
    """For each position of a journey that began at ``learn_until`` or later, the
    seconds to arrival: actual (NULL if the vehicle never arrived) and predicted.

    Usual paces are learnt from positions before ``learn_until`` alone. A
    prediction uses the vehicle's first position and the one it is made for.
    """
    positions = journey_positions(vehicle, devices, routes, since)
    paces = usual_paces(positions.where(F.col("timestamp") < F.lit(learn_until)), routes)
    later = _journeys(positions).where(F.col("first.timestamp") >= F.lit(learn_until)).join(paces, "route_id")
    ahead = positions.join(later.drop("route_id", "last"), "deviceId").where(
        F.col("arrival").isNull() | (F.struct("timestamp", "id") < F.struct("arrival.timestamp", "arrival.id")))
    part = F.greatest(F.col("progress") - F.col("first.progress"), F.lit(0.0))
    pace = ((seconds_between("timestamp", "first.timestamp") + PRIOR_WEIGHT * F.col("usual_pace")) / (part + PRIOR_WEIGHT))
    return ahead.select("id", "deviceId", "timestamp",
                        seconds_between("arrival.timestamp", "timestamp").alias("actual_seconds"),
                        (F.greatest(1 - F.col("progress"), F.lit(0.0)) * pace).alias("predicted_seconds"))
