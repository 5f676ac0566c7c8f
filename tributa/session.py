"""Session settings and the shared work folder.

Jobs that publish snapshots, quarantine tables or stream checkpoints write
under the folder the cluster names in ``spark.checkpoint.dir``.  On a local
session without that setting a private temporary folder is created; on a
cluster the setting is required, because a machine-local folder is not
visible to every executor and does not survive losing one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the settings the jobs are planned for."""
    return (
        SparkSession.builder.master(master)
        .appName("tributa")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints of this session."""
    found = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        found = tempfile.mkdtemp(prefix="tributa-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or overwrite each other's output."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
