"""Session-level helpers: table loading, shared work folders and checkpointing.

Every job receives the caller's ``SparkSession`` and never depends on session
defaults of its own. Intermediate files (round trips, zone writes, staged
tables) go under the session's checkpoint directory, which on a cluster is the
shared folder named by ``spark.checkpoint.dir``. Only when no directory is set
at all (a local test session) does this module create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, set from config if needed.

    A Spark Connect session has no local ``SparkContext``; there the server's
    ``spark.checkpoint.dir`` setting is used as is.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lakeshape-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder path for one run's intermediate output."""
    return f"{checkpoint_root(spark).rstrip('/')}/lakeshape-work/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, rows_per_file: int | None = None) -> DataFrame:
    """``df`` written once to a fresh work folder and read back, for rows that several plans use.

    With ``rows_per_file``, a task that writes more rows cuts them into files that many tasks read.
    """
    spark = df.sparkSession
    folder = work_dir(spark, label)
    writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
    writer.parquet(folder)
    return spark.read.parquet(folder)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that JVM-local tools (embedded JDBC) can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
