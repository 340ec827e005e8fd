"""Session helpers: the time zone the library computes in and scratch storage."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Naive reading times are UTC and hour / day buckets are UTC buckets, so
    every job runs with ``spark.sql.session.timeZone = UTC``.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach. Only when it is unset (local runs and tests)
    a fresh local folder is created and registered as the checkpoint dir;
    on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/meterflow/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back.

    The written table survives the loss of executors (unlike a local
    checkpoint), is read column-pruned by later stages and cuts the lineage,
    so retries and later branches never recompute the work behind it.
    """
    path = new_run_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(found) and system.getFileStatus(found).isDirectory()


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions (default:
    the session's parallelism) when its scan yields fewer.

    Small inputs stored as one Parquet row group scan as a single partition;
    spreading them lets the CPU-heavy per-row parsing use every core. Large
    inputs already scan as many splits and are returned unchanged.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's partitioning.
        return df
    if current >= target:
        return df
    return df.repartition(target)
