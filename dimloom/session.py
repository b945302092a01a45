"""Locations the jobs write to, taken from the session.

Lineage is cut and streaming state is kept under the shared folder the cluster
names in ``spark.checkpoint.dir``; tables are written under the session's
warehouse.  The library never sets either: callers (and tests) do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/dimloom/{purpose}/{uuid.uuid4().hex}"


def state_path(spark: SparkSession, purpose: str) -> str:
    """A stable folder below the checkpoint root, for state that must survive restarts."""
    return f"{checkpoint_root(spark)}/dimloom/{purpose}"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def cut_lineage(df):
    """Checkpoint ``df`` under the session's checkpoint folder and return the stored copy.

    Later actions read the stored rows instead of recomputing the plan, and a lost
    executor does not replay it."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
