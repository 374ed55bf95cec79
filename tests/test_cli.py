"""The command line lists, runs and lands."""

from __future__ import annotations

from fleetlake.__main__ import jobs, main
from fleetlake.plans import lake_queries

from .conftest import data_dir
from .frames import assert_same_rows


def test_jobs_are_listed_by_name(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert {"conditions_summary", "ingest_feeds_to_lake", "delivery_audit"} <= set(names)
    assert set(names) == set(jobs())


def test_run_writes_the_job_result(spark, tmp_path):
    root = str(data_dir() / "sf0.001")
    out = str(tmp_path / "out")
    assert main(["run", "conditions_summary", root, "--output", out]) == 0
    assert_same_rows(spark.read.parquet(out).toPandas(), lake_queries.conditions_summary(spark, root).toPandas())


def test_ingest_once_lands_every_feed(spark, tmp_path):
    root = str(data_dir() / "sf0.001")
    lake = str(tmp_path / "lake")
    assert main(["ingest", "--envelopes", root, "--glob", "feed_messages.parquet", "--lake", lake, "--once"]) == 0
    for table in ("vehicle_feed", "gps_feed", "traffic_feed", "weather_feed", "emergency_feed"):
        assert spark.read.parquet(f"{lake}/data/{table}").count() > 0
