"""Listing files through Hadoop's FileSystem API.

Paths may be local folders or any URI the cluster's Spark can read and write
(hdfs://, s3a://, abfss://, ...), so every listing goes through the
session's Hadoop configuration rather than the local operating system.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _session(spark: SparkSession | None) -> SparkSession:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("an active SparkSession is needed to list files")
    return spark


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(path: str, spark: SparkSession | None = None) -> bool:
    fs, p = _fs_path(_session(spark), path)
    return bool(fs.exists(p))


def is_dir(path: str, spark: SparkSession | None = None) -> bool:
    fs, p = _fs_path(_session(spark), path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dir(path: str, spark: SparkSession | None = None) -> list[tuple[str, str, bool, int]]:
    """(name, full path, is directory, modification time in ms) of each entry;
    [] when the folder does not exist."""
    fs, p = _fs_path(_session(spark), path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), s.getPath().toString(), bool(s.isDirectory()),
             int(s.getModificationTime())) for s in fs.listStatus(p)]


def glob(pattern: str, spark: SparkSession | None = None) -> list[str]:
    """Sorted full paths matching a glob pattern."""
    fs, p = _fs_path(_session(spark), pattern)
    found = fs.globStatus(p)
    return sorted(s.getPath().toString() for s in (found or []))


def qualify(path: str, spark: SparkSession | None = None) -> str:
    """The fully qualified URI of a path (scheme and authority added)."""
    f, p = _fs_path(_session(spark), path)
    return f.makeQualified(p).toUri().toString()
