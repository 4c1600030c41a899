"""Session helpers: where a job may keep intermediate tables.

Jobs that cut lineage or keep progress write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The folder is read from the
session; only a single-machine session without the setting gets a folder of
its own, so a job on a cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster, raises ``RuntimeError`` when neither
    ``spark.checkpoint.dir`` nor a context checkpoint directory is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs keep "
                "intermediate tables there"
            )
        # A single-machine session has no shared storage to name, so a
        # folder of its own stands in for it.
        root = tempfile.mkdtemp(prefix="popcover-checkpoint-")
    sc.setCheckpointDir(root)
    root = sc.getCheckpointDir() or root
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used before an iterative job reads the same rows many times, and before
    a step that must see exactly the same rows twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` on the cluster's file
    system (empty when ``path`` does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def lasting_path(spark: SparkSession, name: str) -> str:
    """A folder that later sessions with the same ``spark.checkpoint.dir`` find
    again, for tables that a job keeps from run to run."""
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark), name)
