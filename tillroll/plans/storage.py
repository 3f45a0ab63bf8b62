"""Where jobs keep the tables they write.

Every table a job writes (the ingested feed, the current panel, the published
``store_week``, streaming state) lives under the shared folder the cluster
names in ``spark.checkpoint.dir``, so that any executor can read it and a
restarted job finds its earlier state. Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib

# Bumped whenever the layout of a written table changes (partitioning, bucket
# count, columns), so a job never merges into a table written differently.
LAYOUT_VERSION = "v5"
# Delivered files that one micro-batch of a stream takes in.
BYTES_PER_TRIGGER = 64 << 30
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises if it is unset."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def dataset_dir(spark: SparkSession, source: str, name: str) -> str:
    """Folder for table ``name`` derived from the feed folder ``source``.

    Tables built from different feeds never share a folder, and rerunning a job
    on the same feed finds the tables of the previous run.
    """
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tillroll/{LAYOUT_VERSION}/{key}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when a row count proves it small.

    The count runs on ``df`` itself, which callers only pass for tables that
    are small by nature (the delivery log, the holiday calendar, a set of
    dates). Above the bound the plain DataFrame is returned and Spark plans a
    shuffle join instead.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used before a DataFrame that was derived from a table overwrites part of
    that same table, and between the steps of long jobs. Once the checkpoint is
    written, nothing reads the shuffle files behind it, so Spark is told to delete
    them. A long job then needs disk for one step at a time.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
