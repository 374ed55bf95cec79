"""Warehouse loads that take only what landed since the last one.

Rows land in named landings. A target keeps each landing in a folder of its
own, by event date: ``<target>/landing=<name>/event_date=<date>``. Late events
join their date without touching what is there, and readers prune by date as
usual. A landing counts as loaded once Spark has marked its folder as complete.
That is the whole record, so it can't disagree with the data. A load that
broke off is written again from its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import fs
from .warehouse import DATE_COLUMN, with_event_date

LANDING = "landing"


def loaded_landings(spark: SparkSession, target: str) -> list[str]:
    """The names of the landings that ``target`` holds in full."""
    names = [n for n in fs.subfolders(spark, target) if n.startswith(f"{LANDING}=")]
    return [n.split("=", 1)[1] for n in names if fs.exists(spark, f"{target}/{n}/_SUCCESS")]


def load_changes(spark: SparkSession, landings: dict[str, DataFrame], target: str) -> list[str]:
    """Load the ``landings`` that ``target`` lacks, every row of them; returns their names.

    Names must be fit for folder names and always stand for the same rows.
    """
    done = set(loaded_landings(spark, target))
    new = [name for name in landings if name not in done]
    for name in new:
        with_event_date(landings[name]).write.mode("overwrite").partitionBy(DATE_COLUMN).parquet(f"{target}/{LANDING}={name}")
    return new


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """All rows of ``target`` with their ``event_date`` and ``landing``; landings still being written are left out."""
    paths = [f"{target}/{LANDING}={name}" for name in loaded_landings(spark, target)]
    # Without a single date, the column would be read as text.
    return spark.read.option("basePath", target).parquet(*paths).withColumn(DATE_COLUMN, F.col(DATE_COLUMN).cast("date"))
