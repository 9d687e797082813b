"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.files import full_path

_local_folder: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, for files of one run.

    The setting must name storage that every machine reaches. Only where it is
    unset, as in tests on one machine, a temporary local folder takes its place.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        if not _local_folder:
            _local_folder.append(tempfile.mkdtemp(prefix="vitrine-llm-"))
        root = _local_folder[0]
    return full_path(spark, f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and written as a table that outlives lost executors.

    The files stay until the checkpoint folder is cleaned, since the frame
    returned is read lazily.
    """
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str):
    """One 64-bit key for the named columns; rows equal in all of them share it."""
    return F.xxhash64(*[F.struct(F.col(c)) for c in columns])


def keyed(docs: DataFrame, *columns: str) -> DataFrame:
    """``key``, the :func:`row_key` of the named columns, and the whole ``row``, whatever its columns are called."""
    return docs.select(row_key(*columns).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it is found to have at most ``rows`` rows.

    It should be cheap to count. With more rows, Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
