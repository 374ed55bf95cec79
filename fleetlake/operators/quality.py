"""Data quality checks over the lake: completeness, repeats, NULLs, spelling,
registry conformance and per-day reconciliation counts.

Each check is an aggregation, so skewed keys are reduced map-side before any
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import FEEDS
from ..functions.rows import distinct_events
from ..functions.timefns import utc_date

KEY = ["deviceId", "timestamp"]


def _stack(feeds: dict[str, DataFrame], build) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [build(f, feeds[f.name]) for f in FEEDS])


def reading_completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """(deviceId, timestamp) keys present in some but not all five feeds.

    Each feed contributes one bit per key; a single aggregation over the
    stacked keys replaces a five-way outer join.
    """
    def keys(f, df):
        return (df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
                .select(*KEY, F.lit(1 << FEEDS.index(f)).alias("bit")))

    bits = _stack(feeds, keys).groupBy(*KEY).agg(F.bit_or("bit").alias("bits"))
    present = [((F.col("bits").bitwiseAND(1 << i)) != 0) for i, _ in enumerate(FEEDS)]
    count = reduce(lambda a, b: a + b, [p.cast("int") for p in present])
    missing = F.filter(F.array(*[F.when(~p, F.lit(f.name)) for p, f in zip(present, FEEDS)]),
                       lambda x: x.isNotNull())
    return (bits.where(F.col("bits") != (1 << len(FEEDS)) - 1)
            .select(*KEY, count.cast("int").alias("feeds_present"), missing.alias("missing")))


def duplicate_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, (deviceId, timestamp) keys held by more than one row."""
    def keys(f, df):
        return (df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
                .select(F.lit(f.name).alias("feed"), *KEY, "id"))

    return (_stack(feeds, keys).groupBy("feed", *KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
            .where(F.col("rows") > 1))


def null_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, and rows NULL in every column.

    One pass per table computes every count; the result is unpivoted with
    ``stack`` so the wide aggregate never shuffles events.
    """
    parts = []
    for f in FEEDS:
        df = feeds[f.name]
        all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in f.columns])
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(all_null).alias("all_null_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(f.columns)])
        pairs = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(f.columns))
        parts.append(agg.select(F.lit(f.name).alias("feed"), "rows", "all_null_rows",
                                F.expr(f"stack({len(f.columns)}, {pairs}) AS (column_name, nulls)")))
    return (reduce(lambda a, b: a.unionByName(b), parts)
            .select("feed", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"), "all_null_rows"))


# Allowed values of the categorical columns, as the producer defines them.
CATEGORIES = {
    ("weather", "weatherCondition"): ["Sunny", "Cloudy", "Rain", "Snow"],
    ("emergency", "type"): ["Accident", "Fire", "Medical", "Police", "None"],
    ("emergency", "status"): ["Active", "Resolved"],
}


def canonical(raw, allowed: list[str]):
    """The allowed value equal to ``raw``, ignoring case and surrounding white space."""
    norm = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    expr = None
    for value in allowed:
        cond = norm == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def canonical_categories(weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Each raw spelling of the categorical columns, its canonical value and rows."""
    tables = {"weather": weather, "emergency": emergency}
    parts = []
    for (feed_name, column), allowed in CATEGORIES.items():
        counts = tables[feed_name].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(column).alias("column_name"), "raw_value",
                                   canonical(F.col("raw_value"), allowed).alias("canonical"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def registry_conformance(vehicle: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct vehicle rows whose device is unregistered, or whose make,
    model, year or fuel type differ from the registry (NULL equals NULL)."""
    fields = ["make", "model", "year", "fuelType"]
    ev = distinct_events(vehicle.where(F.col("deviceId").isNotNull()), ["id", "deviceId", *fields])
    reg = devices.select(F.col("deviceId").alias("reg_device"), *[F.col(c).alias(f"reg_{c}") for c in fields])
    joined = ev.join(reg, ev.deviceId == reg.reg_device, "left")
    differs = [~F.col(c).eqNullSafe(F.col(f"reg_{c}")) for c in fields]
    names = F.filter(F.array(*[F.when(d, F.lit(c)) for d, c in zip(differs, fields)]), lambda x: x.isNotNull())
    issue = (F.when(F.col("reg_device").isNull(), F.lit("unregistered"))
             .when(reduce(lambda a, b: a | b, differs), F.lit("mismatch")))
    out = joined.select("id", "deviceId", issue.alias("issue"),
                        F.when(F.col("reg_device").isNull(), F.array().cast("array<string>"))
                        .otherwise(names).alias("fields"))
    return out.where(F.col("issue").isNotNull())


def daily_feed_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and UTC event date (NULL one group): rows, distinct ids, devices."""
    def rows(f, df):
        return df.select(F.lit(f.name).alias("feed"), utc_date("timestamp").alias("event_date"), "id", "deviceId")

    return (_stack(feeds, rows).groupBy("feed", "event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("id").alias("distinct_ids"),
                 F.countDistinct("deviceId").alias("devices")))
