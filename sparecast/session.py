"""Session settings the jobs are written for.

On a cluster, start Spark as usual and make sure ``spark.checkpoint.dir``
names a shared folder; :func:`tune` only sets what the jobs rely on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "sparecast") -> SparkSession:
    """A local session for development runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is shared storage on a
    cluster; the job never falls back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return f"{root.rstrip('/')}/sparecast/{job}-{uuid.uuid4().hex}"


def kept_dir(spark: SparkSession, name: str) -> str:
    """The folder of a table that outlives the run, under the session's shared checkpoint folder."""
    # Spark makes a new folder for each session below the configured one.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return f"{root.rstrip('/')}/sparecast/{name}"
