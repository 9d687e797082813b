"""Files that tasks open themselves, in any store that Arrow can reach."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if ":/" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI of the store that Spark reads it from.

    A path without a scheme lies in the cluster's default store. Tasks that open
    files themselves would otherwise look for it on their own disks.
    """
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(own).toString()
