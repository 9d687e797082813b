"""Order lines stamped with their order time, stored by order day.

Jobs bounded in time (a trailing week, a day range) can then read only the
days they need through partition pruning instead of the whole line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import SCHEMAS

TIMED_LINE_SCHEMA = T.StructType(SCHEMAS["detailreceipt"].fields + [
    T.StructField("timeOrder", T.TimestampNTZType()), T.StructField("order_day", T.DateType())])


def timed_order_lines(cat: Catalog) -> DataFrame:
    """Every order line, repeats kept, with its receipt's time and day (NULL when unknown).

    Lines without a receipt id skip the join: hashed together they would all
    land in one shuffle partition.
    """
    times = cat.receipt.where(F.col("id").isNotNull()).select(F.col("id").alias("receiptId"),
                                                              "timeOrder")
    lines = cat.detailreceipt
    keyed = lines.where(F.col("receiptId").isNotNull()).join(times, "receiptId", "left")
    unkeyed = lines.where(F.col("receiptId").isNull()).withColumn(
        "timeOrder", F.lit(None).cast("timestamp_ntz"))
    return (keyed.unionByName(unkeyed)
            .select("receiptId", "productId", "quantity", "timeOrder",
                    F.to_date("timeOrder").alias("order_day")))


def write_order_lines_by_day(cat: Catalog, out_dir: str,
                             partitions: int | None = None) -> DataFrame:
    """Write the timed lines partitioned by ``order_day`` and read them back.

    Rows are range-partitioned on (day, receipt) first, so each task writes
    one or two days and a busy day is split over several tasks. Dynamic
    partition overwrite replaces only the days written; NULL days get their
    own partition.
    """
    spark = cat.spark
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = timed_order_lines(cat).repartitionByRange(n, "order_day", "receiptId")
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_day").parquet(out_dir))
    return read_order_lines_by_day(spark, out_dir)


def read_order_lines_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TIMED_LINE_SCHEMA).parquet(path)
