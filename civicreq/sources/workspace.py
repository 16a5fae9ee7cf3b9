"""Shared work folders for written tables and checkpoints.

Jobs that write intermediate or final tables put them under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). A private folder is created only
for a local-mode session that has none, as in tests and single-machine runs; a cluster session without a shared
folder is an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a private one only for local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder that all executors can reach"
            )
        configured = tempfile.mkdtemp(prefix="civicreq-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
