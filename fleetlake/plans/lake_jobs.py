"""Jobs that write: warehouse loads, lake maintenance, state tables and replays.

Each job writes below a fresh run folder under the session's shared folder
(``spark.checkpoint.dir``), then returns what it wrote, read back from
storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..feeds import EMERGENCY, FEEDS, GPS, VEHICLE, WEATHER
from ..functions.payloads import encode
from ..operators import align, incidents, roads
from ..session import run_folder
from ..sinks import catalog, changes, clustering, dashboard, drift, maintenance, rollups, tables, warehouse
from ..sources.tables import read_feed, read_feeds, read_messages, table_path
from ..sources.transport import FileTransport
from ..streaming import state
from .lake_queries import camera_travel_times
from .message_queries import incident_reports


def load_warehouse_targets(spark: SparkSession, root: str) -> DataFrame:
    """Weather events loaded twice into a primary and a backup warehouse, by date."""
    run = run_folder(spark, "warehouse")
    targets = {"primary": f"{run}/primary/weather", "backup": f"{run}/backup/weather"}
    weather = read_feed(spark, root, WEATHER)
    for _ in range(2):
        warehouse.load_warehouse(weather, targets)
    return warehouse.rows_per_date(spark, targets)


def load_warehouse_changes(spark: SparkSession, root: str) -> DataFrame:
    """The lake loaded into two warehouses, then only what the backlog adds, then nothing; rows per date."""
    run = run_folder(spark, "warehouse-changes")
    messages, parts = read_messages(spark, root), []
    for f in FEEDS:
        lake = read_feed(spark, root, f)
        landings = {"lake": lake}
        targets = {name: f"{run}/{name}/{f.name}" for name in ("primary", "backup")}
        for target in targets.values():
            changes.load_changes(spark, landings, target)
        maintenance.backlog_inserts(messages, f, lake).write.parquet(f"{run}/landed/{f.name}")
        landings["backlog"] = spark.read.parquet(f"{run}/landed/{f.name}")
        for name, target in targets.items():
            for _ in range(2):  # the second finds nothing new
                changes.load_changes(spark, landings, target)
            parts.append(changes.read_loaded(spark, target).groupBy(warehouse.DATE_COLUMN).agg(
                F.count("*").alias("rows"), F.count_if(F.col(changes.LANDING) == "backlog").alias("added")).select(
                F.lit(name).alias("target"), F.lit(f.name).alias("feed"), warehouse.DATE_COLUMN, "rows", "added"))
    return reduce(DataFrame.unionByName, parts)


def load_reading_facts(spark: SparkSession, root: str) -> DataFrame:
    """Aligned readings loaded (twice) into a fact table partitioned by UTC date."""
    run = run_folder(spark, "facts")
    path = f"{run}/reading_facts"
    facts = align.align_exact(read_feeds(spark, root))
    for _ in range(2):
        warehouse.load_warehouse(facts, {"facts": path})
    loaded = warehouse.read_target(spark, path)
    incident = F.col("emergency_type").isNotNull() & (F.col("emergency_type") != "None")
    return (loaded.groupBy(warehouse.DATE_COLUMN)
            .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("deviceId").alias("devices"),
                 F.count_if(incident).alias("incidents")))


def dedupe_lake_feed(spark: SparkSession, root: str) -> DataFrame:
    """The GPS lake table with repeated landings removed, written beside it."""
    out = f"{run_folder(spark, 'dedupe')}/gps_feed_dedup"
    maintenance.dedupe(read_feed(spark, root, GPS), out)
    return spark.read.parquet(out).select(*GPS.columns)


def incident_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Current incident state: landed reports and the backlog merged, upserted
    into a state table keyed by incidentId (twice, to show re-runs change nothing)."""
    path = f"{run_folder(spark, 'incident-state')}/incidents"
    current = incidents.latest_status(incident_reports(spark, root))
    for _ in range(2):
        state.upsert(current, path)
    return state.current_state(spark, path, ["incidentId"]).select(
        "incidentId", "deviceId", "type", "status", "last_ts", "first_ts", "reports")


def register_lake_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The five lake tables registered in the catalog where they are, and their columns."""
    run = run_folder(spark, "catalog")
    db = "fleetlake_lake_" + run.rsplit("-", 1)[-1]
    names = catalog.register_lake(spark, root, db, [f.table for f in FEEDS], f"{run}/catalog", layout="file")
    return catalog.describe_columns(spark, db, names)


def catalog_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Messages landed beside the lake with the fields its schemas lack; how well each column is filled."""
    run = run_folder(spark, "schema-drift")
    db = "fleetlake_drift_" + run.rsplit("-", 1)[-1]
    tables.create_database(spark, db, f"{run}/catalog")
    messages, rows = read_messages(spark, root), []
    found = drift.added_columns(messages, FEEDS)
    for f in FEEDS:
        added = found[f.topic]
        lost = drift.land_with_added_columns(messages, f, added, f"{run}/{f.table}")
        drift.create_drifted(spark, f"{db}.{f.table}", table_path(root, f.table), f"{run}/{f.table}", f, added)
        table = spark.table(f"{db}.{f.table}")
        filled = table.agg(*[F.count(f"`{c}`") for c in table.columns]).first()
        rows += [(f.table, c.name, c.dataType.simpleString(), c.name in added, filled[i], lost[i]) for i, c in enumerate(table.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, added boolean, filled bigint, conflicts bigint")


def merge_backlog_into_lake(spark: SparkSession, root: str) -> DataFrame:
    """Decoded backlog upserted by event id into each lake table; counts per feed."""
    run = run_folder(spark, "merge")
    db = "fleetlake_merge_" + run.rsplit("-", 1)[-1]
    tables.create_database(spark, db, f"{run}/catalog")
    messages = read_messages(spark, root)
    rows = []
    for f in FEEDS:
        name = f"{db}.{f.table}"
        added = tables.create_growing(spark, name, table_path(root, f.table), f"{run}/{f.table}")
        counts = maintenance.merge_backlog(spark, name, messages, f, f"{run}/{f.table}", into=added)
        rows.append((f.name, counts["lake_rows"], counts["inserted"], counts["skipped"], counts["rows_after"]))
    return spark.createDataFrame(rows, "feed string, lake_rows bigint, inserted bigint, skipped bigint, rows_after bigint")


def refresh_hourly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The hourly overview built from the lake, then refreshed with the backlog
    (twice, to show that a repeated refresh changes nothing)."""
    run = run_folder(spark, "dashboard")
    feeds, messages = read_feeds(spark, root), read_messages(spark, root)
    lake = dashboard.measured(feeds, new=False)
    dashboard.build(lake, f"{run}/hourly")
    backlog = {f.name: maintenance.backlog_inserts(messages, f, feeds[f.name]) for f in FEEDS}
    dashboard.measured(backlog, new=True).write.parquet(f"{run}/added")
    for _ in range(2):
        dashboard.refresh(lake, spark.read.parquet(f"{run}/added"), f"{run}/hourly")
    return dashboard.read(spark, f"{run}/hourly")


def rollup_from_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and speeds of every day, week and all time, from stored hourly summaries."""
    path = f"{run_folder(spark, 'rollup')}/hours"
    rollups.summarise_hours(read_feed(spark, root, VEHICLE)).write.parquet(path)
    return rollups.answer_periods(spark.read.parquet(path))


def cluster_lake_by_place_and_time(spark: SparkSession, root: str) -> DataFrame:
    """The vehicle table rewritten so that queries for one area or one hour read few files; the ranges of each file."""
    run = run_folder(spark, "cluster")
    db = "fleetlake_cluster_" + run.rsplit("-", 1)[-1]
    tables.create_database(spark, db, f"{run}/catalog")
    name = f"{db}.{VEHICLE.table}"
    tables.create_external(spark, name, table_path(root, VEHICLE.table))
    clustering.cluster(spark, name, f"{run}/{VEHICLE.table}")
    return clustering.file_ranges(spark.table(name))


def fastest_camera_paths(spark: SparkSession, root: str) -> DataFrame:
    """The fastest way between any two traffic cameras, by the times that vehicles took."""
    return roads.fastest_paths(camera_travel_times(spark, root), run_folder(spark, "camera-paths"))


def replay_lake_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """The emergency lake table replayed onto its topic as keyed JSON messages,
    read back from the topic (envelope files offline)."""
    transport = FileTransport(f"{run_folder(spark, 'replay')}/topics")
    lake = read_feed(spark, root, EMERGENCY)
    messages = lake.select(F.lit(EMERGENCY.topic).alias("topic"), F.col("id").alias("key"),
                           encode(EMERGENCY).alias("value"))
    transport.publish(messages)
    return transport.read(spark, [EMERGENCY.topic]).select("topic", "key", "value")


def late_rows_side_table(spark: SparkSession, root: str) -> DataFrame:
    """Messages more than two minutes behind their topic's event-time high mark,
    written to a side table of their own and read back."""
    from ..operators.messages import late_rows

    out = f"{run_folder(spark, 'late-rows')}/late_rows"
    late_rows(read_messages(spark, root)).write.parquet(out)
    return spark.read.parquet(out)
