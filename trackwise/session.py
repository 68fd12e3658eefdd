"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that land tables, or cut a long lineage, write under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the running session and never invented for a
cluster: a machine-local temporary folder would vanish with a lost executor. Only a
``local[...]`` session without a setting gets a temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        # A single-machine session has no cluster to share with: its own disk is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackwise-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write tables need a folder that every "
        "executor can reach (for example an HDFS or object-store path)"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(fallback)
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "trackwise", job, uuid.uuid4().hex)
