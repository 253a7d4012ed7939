"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system every executor can reach. Only a local-mode session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (for example on "
                "HDFS or an object store) so that checkpoints survive the loss of an executor")
        configured = tempfile.mkdtemp(prefix="crashwx-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's table ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
