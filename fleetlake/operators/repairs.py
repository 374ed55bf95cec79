"""Recovering fields of messages that were set aside because they do not decode cleanly.

Two producer mistakes can be undone without guessing: a field name in the wrong
case, and a number sent as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import Feed
from ..functions.payloads import DECODE_OPTIONS, event_time, parse_payload, parsed_payload, payload_text

#: Faults that may leave something to recover.
REPAIRABLE = ("missing_field", "bad_type")
INTEGER = r"^-?(0|[1-9]\d*)$"
NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"


def _name(column: str) -> Column:
    """The name under which an object holds ``column``: its own, or else the only one that differs in case."""
    alike = F.filter(F.map_keys("fields"), lambda k: F.lower(k) == column.lower())
    return F.when(F.map_contains_key("fields", column), F.lit(column)).when(F.size(alike) == 1, F.get(alike, 0))


def _value(feed: Feed, column: str) -> Column:
    """The value of the field called ``n:<column>``, read as the column's type, numbers from text too."""
    name, kind = F.col(f"n:{column}"), feed.field_type(column)
    text = F.try_element_at("fields", name)
    if kind == "timestamp":
        json_type = F.schema_of_variant(F.try_variant_get("whole", F.concat(F.lit('$["'), name, F.lit('"]')), "variant"))
        return event_time(text, json_type == "STRING")
    bare = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    if kind == "int":
        return F.when(bare.rlike(INTEGER), bare.try_cast("int"))
    if kind == "double":
        number = F.when(bare.rlike(NUMBER), bare.try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)
    return text


def repair(messages: DataFrame, feed: Feed) -> DataFrame:
    """The feed's messages decoded with both mistakes undone.

    One row per message: topic, partition, offset, the feed's columns, and
    ``repaired``, the names of the columns that plain decoding leaves NULL and
    this fills (empty if there are none).
    """
    place, text = ["topic", "partition", "offset"], payload_text("value")
    parsed = messages.where(F.col("topic") == feed.topic).select(
        *place, parse_payload(text, feed.schema).alias("plain"), parsed_payload(F.col("value")).alias("whole"),
        F.from_json(text, "map<string,string>", DECODE_OPTIONS).alias("fields"))
    named = parsed.select("*", *[_name(c).alias(f"n:{c}") for c in feed.columns])
    read = named.select(*place, "plain", *[F.coalesce(F.col("plain")[c], _value(feed, c)).alias(c) for c in feed.columns])
    filled = [F.when(F.col("plain")[c].isNull() & F.col(c).isNotNull(), F.lit(c)) for c in feed.columns]
    return read.select(*place, *feed.columns, F.array_compact(F.array(*filled)).alias("repaired"))
