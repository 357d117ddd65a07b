"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings applied to the session a job is handed.  All event times are UTC,
# and adaptive execution re-plans joins and shuffle widths from runtime sizes
# (it turns a sort-merge join into a broadcast only when the measured side is
# under the broadcast threshold, and splits skewed join partitions).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on; returns the session.

    Listing a table with thousands of partition folders (hourly tables)
    runs as one Spark job; its width is capped at the cluster's default
    parallelism rather than one task per folder.
    """
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        width = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(max(1, width)))
    except Exception:
        pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate tables or write their output
    somewhere durable use this folder, so that executors on any host can read
    what another wrote and a lost executor does not lose the data.  Only a
    local-mode session without the setting gets a fresh temporary folder; on
    a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and _is_local(spark):
        # A single-machine session: its own disk is the shared disk.
        root = tempfile.mkdtemp(prefix="usagelens-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/usagelens/{name}-{uuid.uuid4().hex[:12]}"
