"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "dinegrid", driver_memory: str = "12g") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``driver_memory`` only matters in local mode, where the driver hosts the executors.
    On a cluster, pass the cluster master and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB; adaptive execution coalesces
    small ones and splits skewed join partitions at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and lineage checkpoints below it, so every
    executor can read them back after a loss.  It must be set by whoever
    configures the cluster (or by the test harness).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # A single-machine session may use a local folder; a cluster must name a shared one.
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        root = tempfile.mkdtemp(prefix="dinegrid-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
