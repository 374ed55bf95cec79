"""Catalog tables that change in one metadata operation.

Two layouts:

* a plain table is rewritten by writing its next version to a new folder and
  pointing the table at it (compaction, merges into plain tables);
* a *landed* table is partitioned by ``landing``: every landing is a folder
  registered as one partition, so new rows are written once, to a new folder,
  and become visible together when that partition is added.

Readers that resolve the table by name never see a half-written folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, keeping its folder at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def create_external(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} USING parquet LOCATION '{path}'")


def create_growing(spark: SparkSession, table: str, path: str, root: str) -> str:
    """A view ``table`` over the Parquet data at ``path``, which stays as it is,
    and a landed table below ``root`` for rows to come; returns the latter's name."""
    base, added = f"{table}_base", f"{table}_added"
    create_external(spark, base, path)
    schema = spark.table(base).schema
    create_landed(spark, added, schema, root)
    columns = ", ".join(f"`{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_quote(table)} AS SELECT {columns} FROM {_quote(base)} "
              f"UNION ALL SELECT {columns} FROM {_quote(added)}")
    return added


LANDING = "landing"


def create_landed(spark: SparkSession, table: str, schema, root: str, base: str | None = None) -> None:
    """A table partitioned by ``landing`` below ``root``; ``base`` (a folder of
    Parquet files with ``schema``) becomes its first landing."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns}, {LANDING} STRING) USING parquet "
              f"PARTITIONED BY ({LANDING}) LOCATION '{root}'")
    if base:
        spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS PARTITION ({LANDING}='base') LOCATION '{base}'")


def is_landed(spark: SparkSession, table: str) -> bool:
    return any(c.name == LANDING and c.isPartition for c in spark.catalog.listColumns(table))


def add_landing(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> str:
    """Write ``rows`` to ``folder`` and register it as a new landing; returns its name."""
    name = f"land-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {_quote(table)} ADD PARTITION ({LANDING}='{name}') LOCATION '{folder}'")
    return name


def location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    return rows[0].data_type


def next_version_path(versions_root: str) -> str:
    return f"{versions_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def swap_location(spark: SparkSession, table: str, new_path: str) -> None:
    """Point ``table`` at ``new_path`` and drop cached file listings."""
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{new_path}'")
    spark.sql(f"REFRESH TABLE {_quote(table)}")


def replace_contents(spark: SparkSession, table: str, rows: DataFrame, versions_root: str,
                     files: int | None = None) -> str:
    """Write ``rows`` as the table's next version and swap it in; returns its folder.

    ``rows`` is written in full before the swap, so it may safely read the
    table's current version.
    """
    path = next_version_path(versions_root)
    out = rows.coalesce(files) if files else rows
    out.write.parquet(path)
    swap_location(spark, table, path)
    return path
