"""Folders on any file system that Spark reaches, through Hadoop's client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    system, found = _at(spark, path)
    return system.exists(found)


def children(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names in a folder, and whether each is a folder itself."""
    system, found = _at(spark, path)
    return {child.getPath().getName(): child.isDirectory() for child in system.listStatus(found)}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give ``source`` the new name ``target``, which must not exist."""
    system, found = _at(spark, source)
    if not system.rename(found, _at(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_staged(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller has made."""
    system, found = _at(spark, path)
    system.delete(found, True)


def absolute(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and from the root, so that paths compare."""
    system, found = _at(spark, path)
    return system.resolvePath(found).toString() if system.exists(found) else found.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()
