"""Appends that a reader sees whole or not at all.

A stored table is a folder of Parquet files. A new batch is written into a hidden
folder inside it, which readers skip, and one rename shows all of it. A run that stops
before the rename leaves the table as it was, and a batch with a name of its own can be
sent again without counting twice.

Renaming a folder is one step on HDFS, local disks and most cloud file systems; on a
plain object store it is a copy. Read such tables with ``sources.catalog.read_table`` or
with the option ``recursiveFileLookup``, as batches are folders within the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _store(spark: SparkSession, path: str):
    """The file system of ``path``, as Spark resolves it, and a maker of its paths."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return new(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), new


def exists(spark: SparkSession, path: str) -> bool:
    store, new = _store(spark, path)
    return store.exists(new(path))


def show(spark: SparkSession, written: str, shown: str) -> None:
    """Give a finished folder the name under which readers find it."""
    store, new = _store(spark, written)
    if not store.rename(new(written), new(shown)):
        raise OSError(f"cannot rename {written} to {shown}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows of the table, those of appended batches included."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_dir)


def publish(rows: DataFrame, table_dir: str, name: str | None = None, replace: bool = False) -> DataFrame:
    """Add ``rows`` to the table at ``table_dir`` in one step; returns them as stored.

    A batch whose ``name`` the table already has is not added again. With ``replace``
    it takes the old one's place, which stays as a hidden folder. For a moment the
    table then has neither, but never both.
    """
    spark = rows.sparkSession
    shown = f"{table_dir}/batch-{name or uuid.uuid4().hex}"
    if replace or not exists(spark, shown):
        hidden = f"{table_dir}/_unfinished-{uuid.uuid4().hex}"
        rows.write.parquet(hidden)
        if exists(spark, shown):
            show(spark, shown, f"{table_dir}/_replaced-{uuid.uuid4().hex}")
        show(spark, hidden, shown)
    return spark.read.schema(rows.schema).parquet(shown)
