"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that write intermediate tables, new table versions or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage (HDFS, S3, ...); only a local session may fall back to a private temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "keyed-analytics",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster sets it. A local session without that
    setting gets a fresh private folder, registered as the session's checkpoint folder so
    that later calls agree.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyed-analytics-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the work root for one run of a job (created on first write)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
