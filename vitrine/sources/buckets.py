"""Order tables stored in buckets by receipt, so that lines meet their receipts without a shuffle.

Both tables are hashed by receipt into the same number of buckets. Spark then joins them,
and groups lines by receipt, bucket by bucket. The tables are known to the session
catalogue by name; ``register_order_buckets`` makes them known to another session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import SCHEMAS

#: The column that names the receipt in either table.
RECEIPT_COLUMNS = {"receipt": "id", "detailreceipt": "receiptId"}


@dataclass(frozen=True)
class OrderBuckets:
    """Where bucketed order tables lie, into how many buckets, and what their names begin with."""

    path: str
    buckets: int
    prefix: str = "bucketed_"

    def table(self, name: str) -> str:
        return self.prefix + name

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"


def write_order_buckets(cat: Catalog, stored: OrderBuckets) -> Catalog:
    """Write the order tables of ``cat`` in buckets; returns ``cat`` reading them from there.

    Choose as many buckets as keep one of them within an executor's memory: the number
    stays until the tables are written anew. Rows are shuffled by receipt once, so each
    bucket is one sorted file. Tables of these names must not exist yet.
    """
    for name, column in RECEIPT_COLUMNS.items():
        (cat.table(name).repartition(stored.buckets, column).write.bucketBy(stored.buckets, column).sortBy(column)
         .option("path", stored.folder(name)).saveAsTable(stored.table(name)))
    return with_order_buckets(cat, stored)


def register_order_buckets(spark: SparkSession, stored: OrderBuckets) -> None:
    """Make tables written by :func:`write_order_buckets` known to this session's catalogue."""
    for name, column in RECEIPT_COLUMNS.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {stored.table(name)} ({columns}) USING parquet "
                  f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {stored.buckets} BUCKETS "
                  f"LOCATION '{stored.folder(name)}'")


def with_order_buckets(cat: Catalog, stored: OrderBuckets) -> Catalog:
    """``cat`` whose order tables are the bucketed ones."""
    return cat.replace(**{name: cat.spark.table(stored.table(name)) for name in RECEIPT_COLUMNS}, bucketed=True)
