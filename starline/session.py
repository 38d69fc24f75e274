"""Where a job keeps its tables: a folder under the session's checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="starline-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_root(spark: SparkSession, label: str = "run") -> str:
    """A new folder for one job's tables, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/starline/{label}-{uuid.uuid4().hex[:12]}"


def source_path(sf_dir: str, table: str) -> str:
    """Path of one input table, a Parquet file or folder named after it."""
    return f"{sf_dir.rstrip('/')}/{table}.parquet"
