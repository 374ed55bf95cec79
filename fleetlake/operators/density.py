"""A map of where vehicles drive that shows no area with only a few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import with_coordinates
from .convoys import WHITE_SPACE

SQUARE = ["south", "west"]


def traffic_density(vehicle: DataFrame, least_vehicles: int = 5, halvings: int = 6) -> DataFrame:
    """Vehicles and positions per square, as fine as ``least_vehicles`` in each allows.

    Squares of one degree are divided into quarters, up to ``halvings`` times,
    wherever each quarter with any position holds at least ``least_vehicles``.
    Undivided squares with fewer are left out: no difference between published
    squares tells about a smaller group. Device ids that differ in case or
    surrounding white space are one vehicle.

    Each vehicle is first counted once per finest square, so one that sends a
    third of all positions adds little to what the squares are built from.
    """
    copies = F.when(F.col("id").isNull(), F.xxhash64(*vehicle.columns))  # without an id, only whole rows are copies
    rows = with_coordinates(vehicle.where(F.col("deviceId").isNotNull()).select("id", "deviceId", "location", copies.alias("copy")).distinct())
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    finest = rows.groupBy(F.lower(F.btrim("deviceId", F.lit(WHITE_SPACE))).alias("vehicle"),
                          F.floor(F.col("latitude") * 2**halvings).alias("south"),
                          F.floor(F.col("longitude") * 2**halvings).alias("west")).agg(F.count("*").alias("positions"))

    def within(level: str, inner: str):
        """The square of ``level`` that holds a square of the level ``inner``."""
        return [F.expr(f"shiftright({c}, {inner} - ({level}))").alias(c) for c in SQUARE]

    levels = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(halvings))))
    squares = (levels.select("level", *within("level", str(halvings)), "vehicle", "positions").groupBy("level", *SQUARE)
               .agg(F.countDistinct("vehicle").alias("vehicles"), F.sum("positions").alias("positions")))
    divided = (squares.where("level > 0").select((F.col("level") - 1).alias("around"), *within("level - 1", "level"), "vehicles")
               .groupBy("around", *SQUARE).agg(F.min("vehicles").alias("least")).where(F.col("least") >= least_vehicles).drop("least"))
    # A square is shown if all squares around it are divided, and it isn't.
    own = F.struct("level", *SQUARE, "vehicles", "positions").alias("square")
    around = squares.where(F.col("vehicles") >= least_vehicles).select(own, "level", *SQUARE, F.explode(F.sequence(F.lit(0), "level")).alias("around"))
    found = (around.select("square", "around", *within("around", "level")).join(divided.withColumn("divided", F.lit(True)), ["around", *SQUARE], "left")
             .groupBy("square").agg(F.count("divided").alias("n"), F.max(F.when(F.col("divided"), F.col("around"))).alias("last")))
    shown = found.where("n = square.level AND NOT last <=> square.level").select("square.*")
    side = F.pow(F.lit(0.5), "level")
    return shown.select(*[(F.col(c) * side).alias(c) for c in SQUARE], side.alias("side"), "vehicles", "positions")
