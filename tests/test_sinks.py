"""Warehouse loads, catalog registration, compaction, merges and state tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, GPS, WEATHER
from fleetlake.plans import lake_jobs
from fleetlake.sinks import catalog, maintenance, tables, warehouse
from fleetlake.sources import fs
from fleetlake.sources.tables import read_feed, read_messages, table_path
from fleetlake.streaming import state

from .conftest import data_dir
from .frames import assert_same_rows


def _counts(df):
    return df.groupBy(*df.columns).count().toPandas()


def test_load_replaces_only_the_dates_it_holds(spark, tmp_path):
    root = str(data_dir() / "odd")
    weather = read_feed(spark, root, WEATHER)
    target = {"primary": str(tmp_path / "primary"), "backup": str(tmp_path / "backup")}
    # An older partition made up for the test; the load must leave it alone.
    old = weather.limit(3).withColumn("timestamp", F.lit(dt.datetime(1999, 1, 1)))
    warehouse.load_warehouse(old, target)
    warehouse.load_warehouse(weather, target)
    first = warehouse.rows_per_date(spark, target).toPandas()
    warehouse.load_warehouse(weather, target)
    second = warehouse.rows_per_date(spark, target).toPandas()
    assert_same_rows(first, second)
    expected = warehouse.with_event_date(weather).groupBy("event_date").count().toPandas()
    for name in target:
        got = first[first.target == name][["event_date", "rows"]].rename(columns={"rows": "count"})
        kept = got[got.event_date.astype(str) == "1999-01-01"]
        assert int(kept["count"].iloc[0]) == 3
        assert_same_rows(got[got.event_date.astype(str) != "1999-01-01"].reset_index(drop=True), expected)


def test_register_lake_is_idempotent_and_refresh_shows_new_files(spark, tmp_path):
    root = str(data_dir() / "sf0.001")
    lake = str(tmp_path / "lake")
    for f in FEEDS:
        read_feed(spark, root, f).write.parquet(f"{lake}/{f.table}")
    names = catalog.register_lake(spark, lake, "lake_test")
    assert names == sorted(f.table for f in FEEDS)
    assert catalog.register_lake(spark, lake, "lake_test") == names
    cols = catalog.describe_columns(spark, "lake_test", names).toPandas()
    assert len(cols) == 40
    assert set(cols.data_type) == {"string", "timestamp", "double", "int"}
    before = spark.table("lake_test.gps_feed").count()
    read_feed(spark, root, GPS).limit(5).write.mode("append").parquet(f"{lake}/gps_feed")
    catalog.refresh(spark, "lake_test", "gps_feed")
    assert spark.table("lake_test.gps_feed").count() == before + 5


def test_compaction_keeps_rows_and_cuts_files(spark, tmp_path):
    root = str(data_dir() / "odd")
    src = str(tmp_path / "gps")
    gps = read_feed(spark, root, GPS)
    gps.repartition(50).write.parquet(src)
    tables.create_external(spark, "default.gps_small", src)
    before = fs.data_file_count(spark, src)
    new_path = maintenance.compact(spark, "default.gps_small", str(tmp_path / "versions"))
    assert fs.data_file_count(spark, new_path) < before / 10
    assert_same_rows(_counts(spark.table("default.gps_small")), _counts(gps))


def test_merge_inserts_missing_ids_once(spark, tmp_path):
    root = str(data_dir() / "odd")
    spark.sql("CREATE DATABASE IF NOT EXISTS merge_test")
    tables.create_external(spark, "merge_test.gps_feed", table_path(root, GPS.table))
    messages = read_messages(spark, root)
    first = maintenance.merge_backlog(spark, "merge_test.gps_feed", messages, GPS, str(tmp_path / "v"))
    assert first["rows_after"] == first["lake_rows"] + first["inserted"]
    merged = spark.table("merge_test.gps_feed")
    assert merged.count() == first["rows_after"]
    second = maintenance.merge_backlog(spark, "merge_test.gps_feed", messages, GPS, str(tmp_path / "v"))
    assert second["inserted"] == 0
    assert second["lake_rows"] == first["rows_after"]


def test_state_table_keeps_the_latest_change_per_key(spark, tmp_path):
    path = str(tmp_path / "state")
    state.upsert(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), path)
    state.upsert(spark.createDataFrame([("a", 5), (None, 4)], "k string, v int"), path)
    got = {r.k: r.v for r in state.current_state(spark, path, ["k"]).collect()}
    assert got == {"a": 5, "b": 2, None: 4}


def test_dedupe_leaves_one_row_per_id(spark):
    out = lake_jobs.dedupe_lake_feed(spark, str(data_dir() / "odd"))
    raw = read_feed(spark, str(data_dir() / "odd"), GPS)
    assert out.count() == out.select("id").distinct().count()
    assert out.count() == raw.where("id IS NOT NULL").select("id").distinct().count()
    assert out.subtract(raw).count() == 0


def test_load_into_catalog_tables_is_repeatable(spark):
    root = str(data_dir() / "odd")
    weather = read_feed(spark, root, WEATHER)
    spark.sql("CREATE DATABASE IF NOT EXISTS warehouse_test")
    targets = {"primary": "warehouse_test.weather_primary", "backup": "warehouse_test.weather_backup"}
    warehouse.load_warehouse(weather, targets)
    first = warehouse.rows_per_date(spark, targets).toPandas()
    warehouse.load_warehouse(weather, targets)
    assert_same_rows(warehouse.rows_per_date(spark, targets).toPandas(), first)
    assert int(first["rows"].sum()) == 2 * weather.count()
    assert spark.table(targets["primary"]).columns[-1] == "event_date"


def test_merge_into_a_landed_table_writes_only_new_rows(spark, tmp_path):
    root = str(data_dir() / "odd")
    base = str(tmp_path / "base")
    read_feed(spark, root, GPS).write.parquet(base)
    spark.sql("CREATE DATABASE IF NOT EXISTS landed_test")
    tables.create_landed(spark, "landed_test.gps_feed", GPS.schema, str(tmp_path / "table"), base)
    before = spark.table("landed_test.gps_feed").count()
    messages = read_messages(spark, root)
    first = maintenance.merge_backlog(spark, "landed_test.gps_feed", messages, GPS, str(tmp_path / "landings"))
    assert first["lake_rows"] == before and first["inserted"] > 0
    table = spark.table("landed_test.gps_feed")
    assert table.count() == first["rows_after"]
    assert table.where("landing <> 'base'").count() == first["inserted"]
    assert spark.read.parquet(base).count() == before
    second = maintenance.merge_backlog(spark, "landed_test.gps_feed", messages, GPS, str(tmp_path / "landings"))
    assert second["inserted"] == 0 and second["rows_after"] == first["rows_after"]


def test_a_merge_leaves_the_lake_files_and_adds_only_new_rows(spark, tmp_path):
    root = str(data_dir() / "odd")
    tables.create_database(spark, "growing_test", str(tmp_path / "db"))
    added = tables.create_growing(spark, "growing_test.gps_feed", f"{root}/gps_feed.parquet", str(tmp_path / "added"))
    messages, lake = read_messages(spark, root), read_feed(spark, root, GPS)
    first, second = (maintenance.merge_backlog(spark, "growing_test.gps_feed", messages, GPS, str(tmp_path / "added"), into=added)
                     for _ in range(2))
    assert first["inserted"] > 0 and second["inserted"] == 0
    assert spark.table(added).count() == first["inserted"]
    assert spark.table("growing_test.gps_feed").count() == lake.count() + first["inserted"] == second["rows_after"]
    assert lake.select("id").exceptAll(spark.table("growing_test.gps_feed").select("id")).isEmpty()
