"""Session construction and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "corvid", **conf: str) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE, no UI.

    ``master`` and ``shuffle_partitions`` are applied only when given: under
    spark-submit the cluster names the master, and the shuffle width stays the
    cluster's own (adaptive execution coalesces small partitions at run time,
    so the width should be sized for the largest shuffle, not the smallest).
    Local runs and tests pass both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees, so a cluster session
    without the setting is refused.  For a local run without it, a folder is set
    under the session's warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_corvid_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, under the shared root."""
    return f"{checkpoint_root(spark)}/corvid/{name}-{uuid.uuid4().hex[:12]}"
