"""Where jobs may write.

Jobs that land tables or keep checkpoints write below the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a new temporary folder
    (and the setting is filled in); a cluster session raises, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs write their lake, "
            "checkpoints and warehouse tables below it"
        )
    root = tempfile.mkdtemp(prefix="fleetlake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
