"""Keeping feed tables readable when producers add fields.

Messages with fields that a feed's schema doesn't know land beside the older
files with a column for each such field. One view shows both; older rows are
NULL in the added columns.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..feeds import Feed
from ..functions.payloads import decode, parsed_payload
from . import tables
from .catalog import _quote

GIVEN = "given fields"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def added_columns(messages: DataFrame, feeds: tuple[Feed, ...]) -> dict[str, dict[str, str]]:
    """By topic, the fields in each feed's messages that its schema lacks, with the type that holds all their values.

    Names that differ only in case are one column. Fields that are always null
    are left out. All feeds are searched in one pass over the messages.
    """
    declared = reduce(or_, [(F.col("topic") == f.topic) & F.col("name").isin([c.lower() for c in f.columns]) for f in feeds])
    fields = (messages.where(F.col("topic").isin([f.topic for f in feeds]))
              .select("topic", F.explode(parsed_payload(F.col("value")).cast("map<string,variant>")))
              .select("topic", "key", F.lower("key").alias("name"), _kind(F.col("value")).alias("kind"))
              .where(~declared & (F.col("kind") != "VOID")))
    whole, number = F.col("kind") == "BIGINT", F.col("kind").isin("BIGINT", "DOUBLE") | F.col("kind").startswith("DECIMAL")
    kind = (F.when(F.every(whole), "bigint").when(F.every(number), "double")
            .when(F.every(F.col("kind") == "BOOLEAN"), "boolean").otherwise("string"))
    added: dict[str, dict[str, str]] = {f.topic: {} for f in feeds}
    # One row a column: as few as the tables can have.
    for r in fields.groupBy("topic", "name").agg(F.min("key").alias("column"), kind.alias("kind")).orderBy("column").collect():
        added[r.topic][r.column] = r.kind
    return added


def _value(name: str) -> Column:
    """The field's first value that isn't null, whatever the case of its name."""
    return F.get(F.filter(F.col(f"`{GIVEN}`"), lambda field: F.lower(field["key"]) == name.lower()), 0)["value"]


def land_with_added_columns(messages: DataFrame, feed: Feed, added: dict[str, str], folder: str) -> list[int]:
    """Write every message of the feed, decoded, with its ``added`` columns; returns the conflicts of each column.

    A conflict is a message that gives the field a value which its column can't hold, or under a name in another case.
    They are counted while the rows are written, which reads the messages once.
    """
    fields = F.map_entries(parsed_payload(F.col("value")).cast("map<string,variant>"))
    given = messages.where(F.col("topic") == feed.topic).withColumn(GIVEN, F.filter(fields, lambda field: _kind(field["value"]) != "VOID"))
    rows = decode(given, feed, keep=(f"`{GIVEN}`",))
    rows = rows.select("*", *[F.try_variant_get(_value(name), "$", kind).alias(name) for name, kind in added.items()])
    columns, conflicts = [*feed.columns, *added], Observation()
    lost = [F.count_if(F.col(_quote(c)).isNull() & _value(c).isNotNull()).alias(c) for c in columns]
    rows.observe(conflicts, *lost).select(*map(_quote, columns)).write.parquet(folder)
    return [conflicts.get[c] for c in columns]


def create_drifted(spark: SparkSession, table: str, older: str, newer: str, feed: Feed, added: dict[str, str]) -> None:
    """A view ``table`` over the files at ``older``, which stay as they are, and those at ``newer``."""
    names = {part: f"{table}_{part}" for part in ("older", "newer")}
    for part, path in zip(names, (older, newer)):
        tables.create_external(spark, names[part], path)
    declared = ", ".join(map(_quote, feed.columns))
    nulls = "".join(f", CAST(NULL AS {kind}) AS {_quote(name)}" for name, kind in added.items())
    extra = "".join(f", {_quote(name)}" for name in added)
    spark.sql(f"CREATE OR REPLACE VIEW {tables._quote(table)} AS SELECT {declared}{nulls} FROM {tables._quote(names['older'])} "
              f"UNION ALL SELECT {declared}{extra} FROM {tables._quote(names['newer'])}")
