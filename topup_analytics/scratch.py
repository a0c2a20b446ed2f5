"""Folders for written intermediate tables, on storage that every executor sees."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory (``spark.checkpoint.dir``).

    Where none is set, a local session gets a new temporary folder; on a
    cluster that folder would exist on one machine only, so an error is raised.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="topup-shared-")
        spark.sparkContext.setCheckpointDir(root)
    return str(root)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/topup-runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the
    executors that did it.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
