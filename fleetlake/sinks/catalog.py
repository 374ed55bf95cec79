"""Registering lake folders as external catalog tables.

Every folder below the lake root becomes an external Parquet table of the
given database, named as its folder, with the schema read from its files.
Registration is idempotent; batches landed later become visible after
``refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..sources import fs
from ..sources.tables import table_path

COLUMNS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("ordinal", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_lake(spark: SparkSession, root: str, database: str, tables: list[str] | None = None,
                  database_location: str | None = None, layout: str = "folder") -> list[str]:
    """Register the lake's tables in ``database``, where they are; returns their names.

    ``layout`` is 'folder' for a folder per table, or 'file' for tables that
    are single files, which must be named in ``tables``.
    """
    root = root.rstrip("/")
    names = tables if tables is not None else fs.subfolders(spark, root)
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")
    registered = []
    for name in names:
        path = table_path(root, name, layout)
        if not fs.has_data(spark, path):
            continue
        qualified = f"{_quote(database)}.{_quote(name)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
        registered.append(name)
    return registered


def refresh(spark: SparkSession, database: str, table: str) -> None:
    """Make files landed since registration visible to readers of the table."""
    spark.sql(f"REFRESH TABLE {_quote(database)}.{_quote(table)}")


def describe_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """(table_name, ordinal, column_name, data_type) of the registered tables.

    Built from catalog metadata only: one row per column, no data scanned.
    """
    rows = []
    for t in tables:
        schema = spark.table(f"{_quote(database)}.{_quote(t)}").schema
        rows += [(t, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)
