"""Take a live feed of order lines, which repeats deliveries, into the order tables.

Each micro-batch writes its lines to a folder of its own, one row a line, and a
replayed batch overwrites that folder. A line counts as its earliest delivery says,
which may come in a later batch, so deliveries are compared when the lines are
read. No state is kept, and a stopped run resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.batches import exists, publish
from vitrine.sources.catalog import Catalog, read_table, table_path
from vitrine.sources.schemas import LOG_SCHEMAS

FEED = LOG_SCHEMAS["orderline_feed"]
_ORDER = ("timeArrived", "receiptId", "timeOrder", "productId", "quantity")


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``lineId``: the delivery that arrived first, NULL times last. Of
    deliveries at one time, the one with the smallest values is taken, NULL last."""
    fields = [x for c in _ORDER for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))]
    first = feed.groupBy("lineId").agg(F.min(F.struct(*fields)).alias("first"))
    return first.select("lineId", *[F.col(f"first.{c}").alias(c) for c in _ORDER])


def take_batches(spark: SparkSession, feed_dir: str, checkpoint_dir: str, take: Callable[[DataFrame, int], None],
                 files_per_batch: int | None = None) -> None:
    """Give ``take`` all deliveries that have arrived in ``feed_dir``, a batch and its number at a time."""
    reader = spark.readStream.schema(FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(feed_dir).writeStream.foreachBatch(take)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())


def take_order_lines(spark: SparkSession, feed_dir: str, taken_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Take all that has arrived in ``feed_dir``; returns the lines taken so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        earliest_deliveries(batch).write.mode("overwrite").parquet(f"{taken_dir}/batch_id={batch_id}")

    take_batches(spark, feed_dir, checkpoint_dir, write, files_per_batch)
    return taken_lines(spark, taken_dir)


def taken_lines(spark: SparkSession, taken_dir: str) -> DataFrame:
    """Every line taken, once. Before the first batch there is no folder, and no lines."""
    taken = (spark.read.schema(FEED).parquet(taken_dir) if exists(spark, taken_dir)
             else spark.createDataFrame([], FEED))
    return earliest_deliveries(taken).drop("timeArrived").select(
        "lineId", "receiptId", "timeOrder", "productId", "quantity")


def missing_orders(taken: DataFrame, receipt: DataFrame) -> DataFrame:
    """The orders of the lines taken that ``receipt`` lacks, one row each."""
    return (taken.where(F.col("receiptId").isNotNull()).groupBy(F.col("receiptId").alias("id"))
            .agg(F.min("timeOrder").alias("timeOrder")).join(receipt, "id", "left_anti"))


def with_taken_orders(cat: Catalog, taken: DataFrame) -> Catalog:
    """``cat`` whose order tables hold the lines taken and the orders that they lacked."""
    lines = taken.select("receiptId", "productId", "quantity")
    return cat.replace(receipt=cat.receipt.unionByName(missing_orders(taken, cat.receipt)),
                       detailreceipt=cat.detailreceipt.unionByName(lines), timed_lines=None)


def store_taken_orders(spark: SparkSession, root: str, taken_dir: str, name: str = "taken") -> DataFrame:
    """Bring the order tables under ``root`` up to date with all lines taken so far; returns these.

    Each table holds them as one batch called ``name``, put in place in one step. A later call replaces
    it, since an earlier delivery of a known line may have come meanwhile. A run that stops between
    the tables is completed by the next one: orders come first, so that no line lacks its order.
    """
    taken = taken_lines(spark, taken_dir)
    paths = {t: table_path(root, t) for t in ("receipt", "detailreceipt")}
    own = f"/batch-{name}/"
    exported = read_table(spark, root, "receipt").where(~F.col("_metadata.file_path").contains(own)).select("id")
    publish(missing_orders(taken, exported), paths["receipt"], name, replace=True)
    publish(taken.select("receiptId", "productId", "quantity"), paths["detailreceipt"], name, replace=True)
    return taken
