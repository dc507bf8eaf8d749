"""Listing and existence checks through Hadoop's FileSystem, so they work on any cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its filesystem."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty folder that marks a finished step (atomic on HDFS, one object on object stores)."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def fresh(name: str) -> str:
    """A folder name no earlier run has used: writes never replace existing output."""
    import uuid

    return f"{name}-{uuid.uuid4().hex}"

