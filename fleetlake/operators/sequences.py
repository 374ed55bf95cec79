"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task, so a vehicle (or topic) holding a third of the data would hold a
third of the job. These helpers split each key further by a bucket that grows
with the order (an hour of event time, say):

1. rows are hash-partitioned once by (key, bucket); deduplication, the
   per-bucket window and the per-bucket aggregates all reuse that
   partitioning, so the events are scanned and shuffled once;
2. a summary with one row per (key, bucket) carries what crosses bucket
   borders (the last row, run counts, maxima);
3. only that summary is ordered per key, and it has one row per bucket, not
   per event.

``bucket`` must never decrease along ``order`` within a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

B = "_bucket"


def _order(order: list[str]) -> list[Column]:
    return [F.col(c) for c in order]


def bucketed(df: DataFrame, keys: list[str], bucket: Column, dedupe_on: list[str] | None = None) -> DataFrame:
    """Add the bucket column and hash-partition by (keys, bucket).

    With ``dedupe_on``, rows equal on those columns are reduced to one inside
    the same partitioning (copies must fall in the same key and bucket).
    """
    out = df.withColumn(B, bucket).repartition(*keys, B)
    if dedupe_on:
        out = out.dropDuplicates([*keys, B, *dedupe_on])
    return out


def _border(keys: list[str], name: str) -> Column:
    """The summary column ``name`` of the key's previous non-empty bucket."""
    return F.lag(name).over(Window.partitionBy(*keys).orderBy(B))


def _prefix(name: str, keys: list[str], agg=F.sum) -> Column:
    """``agg`` of ``name`` over the key's earlier buckets."""
    return agg(name).over(Window.partitionBy(*keys).orderBy(B).rowsBetween(Window.unboundedPreceding, -1))


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous
    row of the same key in ``order`` order, and ``has_prev``.

    ``df`` must come from :func:`bucketed`.
    """
    w = Window.partitionBy(*keys, B).orderBy(*_order(order))
    df = df.withColumn("_pos", F.row_number().over(w))
    for c in carry:
        df = df.withColumn(prefix + c, F.lag(c).over(w))
    last = df.groupBy(*keys, B).agg(
        F.max(F.struct(*_order(order), *[F.col(c).alias("v_" + c) for c in carry])).alias("_last"))
    border = last.select(*keys, B, _border(keys, "_last").alias("_prev"))
    out = df.join(border, [*keys, B], "left")
    first = F.col("_pos") == 1
    for c in carry:
        out = out.withColumn(prefix + c, F.when(first, F.col("_prev")["v_" + c]).otherwise(F.col(prefix + c)))
    return out.withColumn("has_prev", ~first | F.col("_prev").isNotNull()).drop("_prev", "_pos")


def with_running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, name: str) -> DataFrame:
    """Add ``name``: rows with ``flag`` true from the key's first row up to and
    including this one. ``df`` must come from :func:`bucketed`."""
    df = df.withColumn("_f", F.col(flag).cast("long"))
    w = (Window.partitionBy(*keys, B).orderBy(*_order(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_in", F.sum("_f").over(w))
    totals = df.groupBy(*keys, B).agg(F.sum("_f").alias("_n"))
    offsets = totals.select(*keys, B, F.coalesce(_prefix("_n", keys), F.lit(0)).alias("_off"))
    out = df.join(offsets, [*keys, B], "left")
    return out.withColumn(name, F.col("_off") + F.col("_in")).drop("_f", "_in", "_off")


def with_running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest non-NULL ``value`` over the key's rows strictly
    before this one (NULL when none). ``df`` must come from :func:`bucketed`."""
    w = (Window.partitionBy(*keys, B).orderBy(*_order(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_in", F.max(value).over(w))
    maxima = df.groupBy(*keys, B).agg(F.max(value).alias("_m"))
    earlier = maxima.select(*keys, B, _prefix("_m", keys, F.max).alias("_before"))
    out = df.join(earlier, [*keys, B], "left")
    return out.withColumn(name, F.greatest(F.col("_before"), F.col("_in"))).drop("_in", "_before")


Breaks = Callable[[dict[str, Column], dict[str, Column]], Column]


def run_partials(df: DataFrame, keys: list[str], order: list[str], carry: list[str], breaks: Breaks,
                 partial: list[Column], run: str = "run") -> DataFrame:
    """Number the runs of each key and aggregate every run piece per bucket.

    A run starts at a key's first row and wherever ``breaks(previous, current)``
    holds between consecutive rows (both given as column dicts over
    ``carry``). Returns one row per (key, bucket, piece of a run) holding the
    key columns, ``run`` (1-based, counted across the whole key) and the
    ``partial`` aggregates of that piece; a run spanning buckets yields one
    row per bucket, so callers merge pieces with a final ``groupBy(keys, run)``.

    ``df`` must come from :func:`bucketed`. Events are not shuffled again: the
    window and the piece aggregates run inside the (key, bucket) partitioning,
    and only per-bucket summaries move to stitch runs across buckets.
    """
    w = Window.partitionBy(*keys, B).orderBy(*_order(order))
    prev = {c: F.lag(c).over(w) for c in carry}
    cur = {c: F.col(c) for c in carry}
    pos = F.row_number().over(w)
    starts = F.when(pos == 1, F.lit(0)).otherwise(F.coalesce(breaks(prev, cur), F.lit(False)).cast("int"))
    df = df.withColumn("_start", starts)
    df = df.withColumn("_piece", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = df.groupBy(*keys, B, "_piece").agg(
        *partial,
        F.min(F.struct(*_order(order), *[F.col(c).alias("v_" + c) for c in carry])).alias("_first"),
        F.max(F.struct(*_order(order), *[F.col(c).alias("v_" + c) for c in carry])).alias("_last"),
        F.max("_start").alias("_opens"))
    # One row per bucket: its first and last row and how many runs open inside it.
    summary = (pieces.groupBy(*keys, B)
               .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                    F.max("_piece").alias("_inner")))
    prev_last = _border(keys, "_last")
    first = F.col("_first")
    opens_first = prev_last.isNull() | F.coalesce(
        breaks({c: prev_last["v_" + c] for c in carry}, {c: first["v_" + c] for c in carry}), F.lit(False))
    summary = summary.select(*keys, B, "_inner", opens_first.cast("long").alias("_head"))
    summary = summary.withColumn("_total", F.col("_head") + F.col("_inner"))
    summary = summary.select(*keys, B, "_head", F.coalesce(_prefix("_total", keys), F.lit(0)).alias("_off"))
    out = pieces.join(summary, [*keys, B], "left")
    number = F.col("_off") + F.col("_head") + F.col("_piece")
    return out.withColumn(run, number).drop("_first", "_last", "_opens", "_head", "_off", "_piece", B)


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                      step: Callable[[dict[str, Column], dict[str, Column]], Column]) -> DataFrame:
    """Per key, the sum of ``step(previous, current)`` over consecutive rows.

    Steps inside a bucket are summed by the window; the step across each
    bucket border is taken between summaries. Returns keys and ``steps_sum``
    (0 for a key with one row). ``df`` must come from :func:`bucketed`.
    """
    w = Window.partitionBy(*keys, B).orderBy(*_order(order))
    prev = {c: F.lag(c).over(w) for c in carry}
    cur = {c: F.col(c) for c in carry}
    df = df.withColumn("_step", step(prev, cur))
    summary = df.groupBy(*keys, B).agg(
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("_inner"),
        F.min(F.struct(*_order(order), *[F.col(c).alias("v_" + c) for c in carry])).alias("_first"),
        F.max(F.struct(*_order(order), *[F.col(c).alias("v_" + c) for c in carry])).alias("_last"))
    prev_last = _border(keys, "_last")
    cross = step({c: prev_last["v_" + c] for c in carry}, {c: F.col("_first")["v_" + c] for c in carry})
    summary = summary.select(*keys, (F.col("_inner") + F.coalesce(cross, F.lit(0.0))).alias("_s"))
    return summary.groupBy(*keys).agg(F.sum("_s").alias("steps_sum"))
