"""Scratch folders for materialised intermediates and stream checkpoints.

Everything goes under the session's checkpoint directory, which on a cluster
is a shared, fault-tolerant file system.  Each call gets a fresh sub-folder,
so concurrent or repeated runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, from the context or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that materialise tables or streams"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/dimweave/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new run folder and read it back.

    Later jobs read the files instead of recomputing the plan, and the
    lineage is cut at this point, so a lost executor costs a re-read rather
    than a recomputation.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
