"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a batch write to ``path`` finished (its success marker is there)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def batch_folders(spark: SparkSession, path: str, prefix: str = "batch_id=") -> list[int]:
    """Batch ids of the ``<prefix><id>`` folders under ``path`` that hold a committed write."""
    p, fs = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)
