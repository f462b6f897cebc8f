"""Session settings the jobs read, never silently override."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised intermediates.

    It is the cluster's ``spark.checkpoint.dir``, or the SparkContext's
    checkpoint directory. Where neither is set, it lies in the warehouse, which
    all executors reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            root = None
    return (root or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints").rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tickbars/{name}-{uuid.uuid4().hex[:12]}"
