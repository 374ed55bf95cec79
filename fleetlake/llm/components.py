"""Connected components of a link table, found by Spark jobs alone.

Each round replaces the links by stars that point at smaller nodes: first every
node hands its larger neighbours to the smallest node near it, then its
smaller ones. Links never multiply, so a node with very many links costs no
more than its links. The rounds end when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import keep_table


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def _stars(links: DataFrame) -> DataFrame:
    both = links.union(links.select("near", "node")).toDF("node", "near")
    lowest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    large = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
    lowest = large.groupBy("node").agg(F.min("near").alias("low"))
    small = large.join(lowest, "node").where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
    return small.union(lowest).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` that is not the smallest of its component.

    ``links`` has two columns of one orderable type, a link per row; repeated
    links, both directions and links of a node with itself are allowed. The
    component is its smallest node. No links give no rows.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    now = keep_table(now, "components")
    before, signature = None, _signature(now)
    while signature[0] and signature != before:
        now = keep_table(_stars(now), "components")
        before, signature = signature, _signature(now)
    return now.select("node", F.col("near").alias("component"))
