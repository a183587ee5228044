"""Where jobs write their tables.

Jobs that store results (points, models, round snapshots, quarantines) write under
the shared folder the cluster names in ``spark.checkpoint.dir``; that setting is
read from the session.  Only a local session without the setting gets a fresh
folder of its own, so nothing on a cluster ever lands on a machine-local disk.

Each call of :func:`job_dir` returns a new, unique sub-folder, so concurrent or
repeated runs never overwrite each other's output unless a caller passes the same
path on purpose.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally only when the session is local."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder shared by all executors before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)
