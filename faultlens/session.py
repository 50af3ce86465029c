"""Session helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the folder must be set by whoever runs the session; it is
    never replaced by a machine-local one.  Only a local-mode session without
    the setting gets a fresh temporary folder, which is then registered as the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="faultlens-ckpt-")
    sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/faultlens/{name}/{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` below the checkpoint root and return it as read from there.

    Later steps then read the files, also after an executor is lost, instead of repeating the work.
    """
    path = job_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
