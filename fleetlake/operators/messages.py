"""Jobs over the message log: decoding, validation, delivery and lateness.

The message log has the columns a topic reader delivers (key, value, topic,
partition, offset, timestamp, timestampType). Keys and values are bytes; a
key is compared as its UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..feeds import COMMON_SCHEMA, FEEDS, TOPICS, Feed
from ..functions.payloads import (decode, fault_from_checks, field_checks,
                                  parse_payload, parsed_payload, payload_text, unknown_from_keys)
from ..functions.timefns import MICROS_PER_SECOND, bucket_of, seconds_between
from .sequences import bucketed, with_running_max_before

FAULTS = ("unparseable", "missing_field", "bad_type")


def feed_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    return messages.where(F.col("topic") == feed.topic)


def decode_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Every message of the feed's topic decoded to its typed columns, with
    partition and offset in front; repeats kept."""
    return decode(feed_messages(messages, feed), feed, keep=("partition", "offset"))


def event_fields(text):
    """id, deviceId and timestamp parsed from payload text (a struct column)."""
    return parse_payload(text, COMMON_SCHEMA)


def parse_common(messages: DataFrame) -> DataFrame:
    """id, deviceId and event timestamp of every message of the five feed topics."""
    parsed = parse_payload(payload_text("value"), COMMON_SCHEMA, is_object="is_object")
    return (messages.where(F.col("topic").isin(*TOPICS)).select("topic", "partition", "offset", parsed.alias("data"))
            .select("topic", "partition", "offset", "data.*"))


def classified(messages: DataFrame) -> DataFrame:
    """Messages of the five feed topics with their first fault (NULL when clean)
    and whether they carry fields outside their feed's schema.

    One scan: each payload is parsed once and each field's JSON type is taken
    once, as columns; a per-topic CASE then only compares those columns.
    """
    keep = ["key", "value", "topic", "partition", "offset"]
    parsed = messages.where(F.col("topic").isin(*TOPICS)).select(
        *keep, parsed_payload(F.col("value")).alias("_payload"),
        F.json_object_keys(payload_text("value")).alias("_keys"))
    checks = field_checks(F.col("_payload"), FEEDS, topic=F.col("topic"))
    names = {k: f"_c{i}" for i, k in enumerate(checks)}
    facts = parsed.select(*keep, "_keys", *[expr.alias(names[k]) for k, expr in checks.items()])
    cols = {k: F.col(v) for k, v in names.items()}
    reason = unknown = None
    for f in FEEDS:
        on_topic = F.col("topic") == f.topic
        fault, extra = fault_from_checks(cols, f), cols["object"] & unknown_from_keys(F.col("_keys"), f)
        reason = F.when(on_topic, fault) if reason is None else reason.when(on_topic, fault)
        unknown = F.when(on_topic, extra) if unknown is None else unknown.when(on_topic, extra)
    return facts.select(*keep, reason.alias("reason"), unknown.alias("unknown_field"))


def validation_report(messages: DataFrame) -> DataFrame:
    """Per feed topic: messages by decoding fault, and objects with unknown fields."""
    c = classified(messages)
    return (c.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reason").isNull()).alias("clean"),
                 *[F.count_if(F.col("reason") == r).alias(r) for r in FAULTS],
                 F.count_if("unknown_field").alias("unknown_field")))


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, keyless ones, offset and send-time ranges."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("key").isNull()).alias("keyless"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))


def redelivered(messages: DataFrame) -> DataFrame:
    """(topic, key) pairs held by more than one message, with where and when.

    Byte-identical copies are detected by comparing the least and greatest
    SHA-256 digest, so payloads of any length stay out of the shuffle. A key's
    partitions are gathered as a set, as few as its topic has: a distinct count
    would shuffle all rows a second time.
    """
    keyed = messages.where(F.col("key").isNotNull()).select(
        "topic", payload_text("key").alias("key"), "partition", F.unhex(F.sha2("value", 256)).alias("digest"), "timestamp")
    return (keyed.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.size(F.collect_set("partition")).cast("bigint").alias("partitions"),
                 (F.min("digest") == F.max("digest")).alias("same_value"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .where(F.col("copies") > 1))


def _found_keys(messages: DataFrame) -> DataFrame:
    """Distinct (topic, key text) of the log with the lowest partition of each."""
    return (messages.where(F.col("key").isNotNull())
            .groupBy("topic", payload_text("key").alias("key"))
            .agg(F.min("partition").alias("partition")))


def delivery_audit(send_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Sent keys that reached their topic, per (topic, lowest partition), and
    the ones that did not, per topic."""
    sent = send_log.select("topic", "key").distinct()
    joined = sent.join(_found_keys(messages), ["topic", "key"], "left")
    status = F.when(F.col("partition").isNotNull(), F.lit("delivered")).otherwise(F.lit("missing"))
    return (joined.groupBy("topic", "partition", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("messages")))


def callback_reconciliation(send_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic: producer callbacks checked against what reached the topic."""
    keys = (send_log.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.count_if(F.col("result") == "delivered").alias("delivered_reports"),
                 F.count(F.col("result")).alias("reports")))
    found = _found_keys(messages).select("topic", "key", F.lit(True).alias("found"))
    j = keys.join(found, ["topic", "key"], "left").withColumn("found", F.coalesce("found", F.lit(False)))
    return (j.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("keys_sent"),
                 F.count_if("found").alias("found"),
                 F.count_if(~F.col("found")).alias("missing"),
                 F.count_if(F.col("sends") > 1).alias("retried"),
                 F.count_if(F.col("found") & (F.col("delivered_reports") == 0)).alias("failed_but_found"),
                 F.count_if(~F.col("found") & (F.col("delivered_reports") > 0)).alias("reported_but_missing"),
                 F.count_if(F.col("reports") == 0).alias("unreported")))


def late_arrivals(messages: DataFrame, threshold_seconds: int = 120) -> DataFrame:
    """Per feed topic: messages sent more than ``threshold_seconds`` after their
    event time, the largest delay, and those stamped after their send time.

    Messages without a decodable event time have no delay and are left out by
    the aggregates themselves rather than by a filter, which the optimizer
    would push below the parse and so parse every payload twice.
    """
    common = event_fields(payload_text("value"))
    ev = (messages.where(F.col("topic").isin(*TOPICS))
          .select("topic", seconds_between(F.col("timestamp"), common["timestamp"]).alias("delay")))
    return (ev.groupBy("topic")
            .agg(F.count("delay").alias("messages"),
                 F.count_if(F.col("delay") > threshold_seconds).alias("late"),
                 F.max("delay").alias("max_delay_seconds"),
                 F.count_if(F.col("delay") < 0).alias("negative"))
            .where(F.col("messages") > 0))


def late_rows(messages: DataFrame, allowed_seconds: int = 120, bucket_seconds: int = 60,
              earlier_marks: DataFrame | None = None) -> DataFrame:
    """Messages whose event time is more than ``allowed_seconds`` behind the
    greatest event time seen earlier on their topic, in arrival order
    (send timestamp, partition, offset).

    The running maximum per topic is computed over send-time buckets, so the
    five topics are not each funnelled through one task. ``earlier_marks``
    (topic, high_mark) carries the marks of messages that arrived before
    ``messages``, as a stream does from one micro-batch to the next.
    """
    common = event_fields(payload_text("value"))
    ev = (messages.where(F.col("topic").isin(*TOPICS))
          .select("topic", "partition", "offset", F.col("timestamp").alias("sent_at"),
                  common["timestamp"].alias("event_ts")))
    ev = bucketed(ev, ["topic"], bucket_of("sent_at", bucket_seconds * MICROS_PER_SECOND))
    ev = with_running_max_before(ev, ["topic"], ["sent_at", "partition", "offset"], "event_ts", "high_mark")
    if earlier_marks is not None:
        # One row per feed topic: a bounded table, broadcast to every task.
        marks = F.broadcast(earlier_marks.select("topic", F.col("high_mark").alias("_earlier")))
        ev = (ev.join(marks, "topic", "left")
              .withColumn("high_mark", F.greatest("high_mark", "_earlier")).drop("_earlier"))
    late = (F.col("event_ts").isNotNull() & F.col("high_mark").isNotNull()
            & (F.col("event_ts") < F.col("high_mark") - F.expr(f"INTERVAL {allowed_seconds} SECONDS")))
    return ev.where(late).select("topic", "partition", "offset", "event_ts", "high_mark",
                                 seconds_between("high_mark", "event_ts").alias("lateness_seconds"))


def topic_high_marks(messages: DataFrame) -> DataFrame:
    """(topic, high_mark): the greatest decoded event time per feed topic."""
    common = event_fields(payload_text("value"))
    return (messages.where(F.col("topic").isin(*TOPICS))
            .groupBy("topic").agg(F.max(common["timestamp"]).alias("high_mark")))


def device_latency(messages: DataFrame, threshold_seconds: int = 120, accuracy: int = 10_000) -> DataFrame:
    """Per feed topic and device: how long after their event time messages were
    sent. Median delay comes from a mergeable quantile sketch, so a device
    sending a third of all messages costs one sketch, not one task. Messages
    without a decodable device or event time drop out through the counts, not
    through a filter that would parse each payload a second time."""
    common = event_fields(payload_text("value"))
    ev = (messages.where(F.col("topic").isin(*TOPICS))
          .select("topic", common["deviceId"].alias("deviceId"),
                  seconds_between(F.col("timestamp"), common["timestamp"]).alias("delay")))
    delay = F.when(F.col("deviceId").isNotNull(), F.col("delay"))
    return (ev.groupBy("topic", "deviceId")
            .agg(F.count(delay).alias("messages"),
                 F.percentile_approx(delay, 0.5, accuracy).alias("median_delay_seconds"),
                 F.max(delay).alias("max_delay_seconds"),
                 F.count_if(delay > threshold_seconds).alias("late"))
            .where(F.col("messages") > 0))
