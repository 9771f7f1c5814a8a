"""File-system checks through Hadoop's FileSystem API (local, HDFS and object
stores alike). Sessions without JVM access (Spark Connect) fall back to the
local file system for local paths."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    try:
        fs, p = _fs_path(spark, path)
    except Exception:
        return os.path.exists(_local(path))
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    try:
        fs, p = _fs_path(spark, path)
    except Exception:
        return os.path.isdir(_local(path))
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder."""
    try:
        fs, p = _fs_path(spark, path)
    except Exception:
        return sorted(os.listdir(_local(path)))
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
