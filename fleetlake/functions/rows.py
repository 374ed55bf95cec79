"""Row-set helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_events(df: DataFrame, columns: list[str] | None = None, id_col: str = "id") -> DataFrame:
    """Distinct rows of a feed table, projected to ``columns``.

    Lake rows that share an event id are copies of one landing, so the
    distinct projected rows (with the id kept) are exactly the projections of
    the distinct rows. Columns the caller does not need are pruned at the
    scan, and the grouping is a hash aggregate with map-side combine: a row
    repeated a third of the table still reaches the shuffle once per task.
    """
    columns = list(columns or df.columns)
    keep = columns if id_col in columns else [id_col, *columns]
    return df.select(*keep).distinct().select(*columns)


def keyed_events(df: DataFrame, columns: list[str], id_col: str = "id") -> DataFrame:
    """Distinct rows with non-NULL ``deviceId`` and ``timestamp``."""
    return distinct_events(
        df.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()), columns, id_col)
