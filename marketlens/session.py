"""Spark session and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on.

    AQE stays on so joins are re-planned on runtime sizes (broadcast only when
    the measured side is small) and skewed partitions of the hot market are
    split. Timestamps carry no zone, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints and written tables.

    The setting must point at storage every executor can reach; jobs that cut
    lineage or keep streaming state write below it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before "
            "running jobs that checkpoint or keep state")
    return str(root).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of a reused intermediate of market grain.

    With a shared checkpoint folder the rows are written there (a reliable
    checkpoint survives the loss of executors, and later plans start from the
    stored rows instead of re-planning the whole pipeline). Without one, the
    rows are cached; lost partitions are then recomputed from lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(str(root))
        # persist first, so writing the checkpoint reads the computed rows
        # instead of running the whole pipeline a second time
        df.persist(StorageLevel.MEMORY_AND_DISK)
        stored = df.checkpoint(eager=True)
        df.unpersist()
        return stored
    return df.persist(StorageLevel.MEMORY_AND_DISK)
