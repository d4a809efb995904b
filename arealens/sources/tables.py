"""Table access and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables use it, so their files survive the loss of
    an executor. It must be set by the session; there is no machine-local fallback.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session may use a private folder of its own.
        import tempfile

        root = tempfile.mkdtemp(prefix="arealens-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared scratch root (not created here)."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch root and read it back.

    Used for small computed tables (fitted models, cluster centres, iteration states) that later
    steps read several times: the work runs once, the lineage is cut, and the files survive the
    loss of an executor.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
