"""Loading lake data into date-partitioned warehouse tables.

A load adds ``event_date`` (the UTC date of the event time) and overwrites
exactly the date partitions present in its input, leaving every other date
untouched, so repeating a load changes nothing. Targets (for example a
primary and a backup warehouse) are written one after the other, not
atomically together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import utc_date

DATE_COLUMN = "event_date"


def with_event_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn(DATE_COLUMN, utc_date(ts))


def is_table_name(target: str) -> bool:
    """A target without a path separator or scheme names a catalog table."""
    return "/" not in target and ":" not in target


def write_dates(df: DataFrame, target: str) -> None:
    """Replace the ``event_date`` partitions of ``df`` in ``target`` (a folder or
    a catalog table), keeping every other date."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if not is_table_name(target):
        writer.partitionBy(DATE_COLUMN).parquet(target)
    elif df.sparkSession.catalog.tableExists(target):
        table_columns = df.sparkSession.table(target).columns
        df.select(*table_columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(target)
    else:
        writer.partitionBy(DATE_COLUMN).format("parquet").saveAsTable(target)


def load_warehouse(df: DataFrame, targets: dict[str, str],
                   transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Load ``df`` (plus event_date) into each target (folder or table) in order."""
    rows = with_event_date(df)
    if transform is not None:
        rows = transform(rows)
    for path in targets.values():
        write_dates(rows, path)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.table(target) if is_table_name(target) else spark.read.parquet(target)


def rows_per_date(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """(target, event_date, rows) for every target, read back from storage."""
    out = None
    for name, target in targets.items():
        counts = (read_target(spark, target).groupBy(DATE_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("target"), DATE_COLUMN, "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out
