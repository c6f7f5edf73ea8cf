"""Finding, moving and deleting files on any file system that Spark can write to, with the session's own settings.

A path without a scheme belongs to the cluster's default file system, as it does when Spark reads or writes it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def matching(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Files and folders whose path matches the glob ``pattern``, with their sizes; none if a folder is missing."""
    files, located = _locate(spark, pattern)
    return {found.getPath().toString(): found.getLen() for found in files.globStatus(located) or ()}


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _locate(spark, path)
    return files.exists(located)


def move(spark: SparkSession, paths: list[str], folder: str) -> None:
    """Move files into ``folder`` on the same file system, under their own names. Only for what the caller has written itself."""
    files, target = _locate(spark, folder)
    files.mkdirs(target)
    for path in paths:
        source = _locate(spark, path)[1]
        if not files.rename(source, spark._jvm.org.apache.hadoop.fs.Path(target, source.getName())):
            raise OSError(f"could not move {path} to {folder}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file, or a folder with all it holds. Only for what the caller has written itself."""
    files, located = _locate(spark, path)
    files.delete(located, True)
