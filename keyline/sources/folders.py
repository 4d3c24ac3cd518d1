"""Folders that Spark has finished writing, on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _file_system(spark, path)
    return files.exists(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a write to the folder ended; one that a crash cut short leaves no such mark."""
    return exists(spark, f"{path}/_SUCCESS")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, in order; none if it does not exist."""
    files, found = _file_system(spark, path)
    if not files.exists(found):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(found) if entry.isDirectory())
