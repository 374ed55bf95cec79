"""Where jobs write."""

from __future__ import annotations

from fleetlake.session import run_folder, shared_root


def test_jobs_write_below_the_configured_shared_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(f"{configured.rstrip('/')}/job/run-") and first != second
