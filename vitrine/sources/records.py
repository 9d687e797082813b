"""Record lookups and appends to stored tables.

Appends show a whole batch in one step (see ``sources.batches``), so a stopped run leaves
the table as it was. (A JDBC sink commits per partition instead and gives no such
guarantee.)
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.batches import publish, read_batches
from vitrine.sources.schemas import SCHEMAS


def lookup_records(table: DataFrame, column: str, keys: Iterable | DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals one of ``keys``, each row once.

    ``keys`` is a collection of values of the column's type or a one-column
    DataFrame of them. Comparison is exact (case, accents and spaces
    count); NULL never matches.
    """
    kind = table.schema[column].dataType
    if isinstance(keys, DataFrame):
        key_df = keys.select(keys.columns[0]).toDF("_key")
    else:
        rows = [(k,) for k in keys]
        key_df = table.sparkSession.createDataFrame(rows, f"_key {kind.simpleString()}")
    key_df = key_df.select(F.col("_key").cast(kind).alias("_key"))
    return table.join(key_df, table[column] == key_df["_key"], "left_semi")


def _dense_ids(staged: DataFrame, start_after) -> DataFrame:
    """``staged`` with ``id`` = ``start_after`` + 1, 2, ... in stored order.

    Row offsets come from per-partition counts (a frame of one row per
    partition), so no single task numbers all rows. ``staged`` must be a
    scan of written files, so the partitioning is the same on every pass.
    """
    tagged = (staged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    new_id = (F.lit(start_after).cast("bigint") + F.col("_offset") + F.col("_mid")
              - F.col("_first") + F.lit(1))
    return tagged.join(F.broadcast(offsets), "_pid").withColumn("id", new_id)


def append_with_ids(spark: SparkSession, table_dir: str, batch: DataFrame,
                    staging_dir: str) -> DataFrame:
    """Append ``batch`` (product columns without ``id``) to the product table
    at ``table_dir``, each row with a new id above every existing id.

    The batch is first written to a staging folder and numbered from that
    stored copy. The table gains all rows in one step or none, and they are
    returned as stored. Assumes a single writer.
    """
    schema = SCHEMAS["product"]
    run = os.path.join(staging_dir, f"append-{uuid.uuid4().hex}")
    values = [f.name for f in schema.fields if f.name != "id"]
    batch.select(*[F.col(c).cast(schema[c].dataType) for c in values]) \
        .write.parquet(os.path.join(run, "batch"))
    existing = read_batches(spark, table_dir, schema)
    top = existing.agg(F.max("id").alias("m")).first()["m"] or 0
    staged = spark.read.parquet(os.path.join(run, "batch"))
    return publish(_dense_ids(staged, top).select("id", *values), table_dir)


def bulk_append(table_dir: str, batch: DataFrame, table: str = "detailreceipt",
                name: str | None = None) -> DataFrame:
    """Append ``batch`` to the table at ``table_dir``, all of it or nothing.

    Columns are matched by name; nothing is deduplicated or checked.
    Returns the rows as stored. A batch sent again under the same ``name`` counts once.
    """
    schema = SCHEMAS[table]
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return publish(rows, table_dir, name)


#: Spark hands lists of up to this many values to the Parquet reader as they are, longer ones as a range.
_LIST = 10


def write_lookup_table(rows: DataFrame, path: str, *columns: str, values: int | None = None) -> None:
    """Write ``rows`` to ``path`` with a Bloom filter on each of ``columns`` for every row group.

    :func:`find_records` then skips the row groups that lack its keys, even though the table
    is not sorted by that column. ``values`` is the number of distinct values to expect in
    a row group; without it, each filter takes up to Parquet's limit of a megabyte.
    """
    writer = rows.write
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        if values is not None:
            writer = writer.option(f"parquet.bloom.filter.expected.ndv#{column}", str(values))
    writer.parquet(path)


def find_records(table: DataFrame, column: str, keys: Iterable) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals one of a few ``keys``, each row once.

    The same rows as :func:`lookup_records`, by a filter that reaches the Parquet reader
    in lists short enough to be held against its Bloom filters. NULL never matches.
    """
    wanted = sorted({k for k in keys if k is not None})
    found = F.lit(False)
    for i in range(0, len(wanted), _LIST):
        found = found | F.col(column).isin(wanted[i:i + _LIST])
    return table.where(found)
