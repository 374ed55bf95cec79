"""Position and route arithmetic as column expressions.

Positions travel as the text of a JSON array ``[latitude, longitude]``. A
route is a straight segment from an origin to a destination, measured in
planar degrees like the producer's route model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .payloads import DECODE_OPTIONS

ROUTE_COLUMNS = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
# A number that is no coordinate; it marks the end of a location's text.
CLOSING = 271828.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinates(location: Column | str = "location") -> tuple[Column, Column]:
    """(latitude, longitude) from location text.

    Both are NULL unless the text is a JSON array of exactly two numbers.
    """
    # The text must be followed by the closing element, or something else stands behind its array.
    closed = F.concat(F.lit("["), _col(location), F.lit(f",[{CLOSING}]]"))
    arrays = F.from_json(closed, "array<array<double>>", {"allowNonNumericNumbers": DECODE_OPTIONS["allowNonNumericNumbers"]})
    arr = F.get(arrays, 0)
    ok = ((F.size(arrays) == 2) & (F.get(F.get(arrays, 1), 0) == CLOSING)
          & (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull())
    return F.when(ok, F.get(arr, 0)), F.when(ok, F.get(arr, 1))


def with_coordinates(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``latitude`` and ``longitude`` recovered from ``location``."""
    lat, lon = coordinates(location)
    return df.withColumn("latitude", lat).withColumn("longitude", lon)


def has_arrived(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Quadrant arrival test against the row's route columns.

    ``(p - dest) * sign(dest - origin) >= 0`` on both axes: exactly at the
    destination has arrived, past it on one axis only has not, and on a loop
    route (destination = origin) every positioned row has arrived. NULL
    coordinates or a NULL route never arrive.
    """
    lat, lon = _col(lat), _col(lon)
    on_lat = (lat - F.col("dest_lat")) * F.signum(F.col("dest_lat") - F.col("origin_lat")) >= 0
    on_lon = (lon - F.col("dest_lon")) * F.signum(F.col("dest_lon") - F.col("origin_lon")) >= 0
    return F.coalesce(on_lat & on_lon, F.lit(False))


def route_progress(lat: Column | str = "latitude", lon: Column | str = "longitude") -> tuple[Column, Column]:
    """(progress, off_route) of a position against the row's route columns.

    With d = dest - origin, progress = ((p - origin) . d) / (d . d), not
    clamped; off_route is the distance from p to origin + progress * d. Both
    are NULL for a NULL position or route, or a loop route (d . d = 0).
    """
    lat, lon = _col(lat), _col(lon)
    dlat = F.col("dest_lat") - F.col("origin_lat")
    dlon = F.col("dest_lon") - F.col("origin_lon")
    dd = dlat * dlat + dlon * dlon
    plat = lat - F.col("origin_lat")
    plon = lon - F.col("origin_lon")
    progress = F.when(dd > 0, (plat * dlat + plon * dlon) / dd)
    off = F.sqrt(F.pow(plat - progress * dlat, 2) + F.pow(plon - progress * dlon, 2))
    return progress, off


def segment_distance(lat: Column, lon: Column, olat: Column, olon: Column, elat: Column, elon: Column) -> Column:
    """Distance from a point to a segment, with the projection clamped to it."""
    dlat = elat - olat
    dlon = elon - olon
    dd = dlat * dlat + dlon * dlon
    t = F.least(F.greatest(((lat - olat) * dlat + (lon - olon) * dlon) / dd, F.lit(0.0)), F.lit(1.0))
    return F.sqrt(F.pow(lat - olat - t * dlat, 2) + F.pow(lon - olon - t * dlon, 2))


def step_length(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column) -> Column:
    """Planar distance between two positions, in degrees."""
    return F.sqrt(F.pow(lat - prev_lat, 2) + F.pow(lon - prev_lon, 2))
