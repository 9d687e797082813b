"""Remaining stock per product, kept current while a live feed of orders arrives.

Three folders under one root hold what each micro-batch adds, in a folder of its own that a
replayed batch overwrites: ``lines`` (the deliveries), ``sales`` (units per product and order time)
and ``stock`` (new rows of the products sold). A delivery that replaces another one of its
line takes that one's units back, so lines count once in whatever order they arrive. Every
``FULL`` batches, sales and stock are written whole, and later batches start there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.demand import units_in_stock
from vitrine.sources.batches import exists
from vitrine.sources.catalog import Catalog
from vitrine.streaming.intake import FEED, earliest_deliveries, take_batches

#: Batches from one whole copy of the sales and the stock to the next.
FULL = 50


def opening_stock(cat: Catalog) -> DataFrame:
    """Every product's stock before the feed, with nothing sold."""
    none = F.lit(0).cast("bigint")
    return cat.product.select("id").distinct().join(units_in_stock(cat), "id", "left").select(
        "id", F.coalesce("qty", F.lit(0)).cast("bigint").alias("qty_start"), none.alias("units"), none.alias("timed"),
        F.lit(None).cast("timestamp_ntz").alias("sold_out_at"))


def _sales(lines: DataFrame, sign: int) -> DataFrame:
    """``units`` of the lines and, of those, ``timed``: the ones above zero whose order time is known."""
    units = F.coalesce("quantity", F.lit(0))
    timed = F.when(F.col("timeOrder").isNotNull(), F.greatest(units, F.lit(0))).otherwise(0)
    return lines.where(F.col("productId").isNotNull()).select(
        "productId", "timeOrder", (units * sign).cast("bigint").alias("units"), (timed * sign).cast("bigint").alias("timed"))


def _summed(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(F.sum("units").alias("units"), F.sum("timed").alias("timed"))


def sold_out_times(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``id`` and ``sold_out_at``, the first order time by which a product's sales reach its ``qty_start``.

    ``sales`` has ``productId``, ``timeOrder`` and ``units``. They add up within each hour and
    then over the hours, so that a best seller's orders are spread over many tasks.
    """
    hour = ["productId", "day", "hour"]
    times = (sales.where(F.col("timeOrder").isNotNull())
             .join(products.select(F.col("id").alias("productId"), "qty_start"), "productId")
             .groupBy("productId", "qty_start", "timeOrder").agg(F.sum("units").alias("units"))
             .select("*", F.to_date("timeOrder").alias("day"), F.hour("timeOrder").alias("hour")))
    earlier = Window.partitionBy("productId").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (times.groupBy(*hour).agg(F.sum("units").alias("units"))
              .select(*hour, F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before")))
    within = F.sum("units").over(Window.partitionBy(*hour).orderBy("timeOrder"))
    return (times.withColumn("within", within).join(before, hour)
            .where(F.col("before") + F.col("within") >= F.col("qty_start"))
            .groupBy(F.col("productId").alias("id")).agg(F.min("timeOrder").alias("sold_out_at")))


def _batches(spark: SparkSession, path: str, schema, first: int, end: int) -> DataFrame:
    """Rows of the batches ``first`` to ``end - 1``, with their ``batch_id``."""
    if end == 0:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    return rows.where((F.col("batch_id") >= first) & (F.col("batch_id") < end))


def _latest(stock: DataFrame) -> DataFrame:
    row = F.struct("qty_start", "units", "timed", "sold_out_at")
    return stock.groupBy("id").agg(F.max_by(row, "batch_id").alias("row")).select("id", "row.*")


def take_sales(cat: Catalog, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add one batch of deliveries to the three folders."""
    spark, whole, start = batch.sparkSession, batch_id % FULL == 0, max(batch_id - 1, 0) // FULL * FULL
    write = lambda rows, name: rows.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
    write(earliest_deliveries(batch), "lines")
    new = spark.read.schema(FEED).parquet(f"{root}/lines/batch_id={batch_id}")
    low, high = new.agg(F.min("lineId"), F.max("lineId")).first()
    # most lines are delivered again soon, so few files hold earlier deliveries of these
    old = (_batches(spark, f"{root}/lines", FEED, 0, batch_id).where(F.col("lineId").between(low, high))
           .join(new.select("lineId"), "lineId", "left_semi").select(*new.columns))
    counted = _sales(earliest_deliveries(new.union(old)), 1).union(_sales(earliest_deliveries(old), -1))
    changes = _summed(counted, "productId", "timeOrder").where("units != 0 OR timed != 0").persist()
    sales = _batches(spark, f"{root}/sales", changes.schema, start, batch_id).select(*changes.columns).union(changes)
    write(_summed(sales, "productId", "timeOrder") if whole else changes, "sales")

    opening = opening_stock(cat)
    stock = _latest(_batches(spark, f"{root}/stock", opening.schema, start, batch_id)) if batch_id else opening
    sold = _summed(changes, "productId").toDF("id", "more", "more_timed")
    rows = stock.join(sold, "id", "left" if whole else "inner").select(
        "id", "qty_start", (F.col("units") + F.coalesce("more", F.lit(0))).alias("units"),
        (F.col("timed") + F.coalesce("more_timed", F.lit(0))).alias("timed"), F.col("sold_out_at").alias("was"),
        F.col("more").isNotNull().alias("changed"))
    # only products that may have sold out need their earlier sales
    times = sold_out_times(sales, rows.where("changed AND qty_start > 0 AND timed >= qty_start"))
    write(rows.join(times, "id", "left").select("id", "qty_start", "units", "timed", F.when(
        F.col("changed"), F.col("sold_out_at")).otherwise(F.col("was")).alias("sold_out_at")), "stock")
    changes.unpersist()


def current_stock(cat: Catalog, root: str) -> DataFrame:
    """``qty_start``, ``units`` sold, ``qty_left`` and ``sold_out_at`` of every product, after the batches so far."""
    spark, stock = cat.product.sparkSession, opening_stock(cat)
    if exists(spark, f"{root}/stock"):
        versions = spark.read.schema(stock.schema).parquet(f"{root}/stock")
        last = versions.agg(F.max("batch_id")).first()[0] or 0
        stock = _latest(_batches(spark, f"{root}/stock", stock.schema, last // FULL * FULL, last + 1))
    return cat.product.select("id").join(stock, "id").select(
        "id", "qty_start", "units", (F.col("qty_start") - F.col("units")).alias("qty_left"), "sold_out_at")


def live_stock(cat: Catalog, feed_dir: str, root: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Take all orders that have arrived in ``feed_dir``; returns the current stock.

    ``cat`` holds the products and their stock before the feed. A product sold out at the first
    order time by which its lines reach that stock; lines without a time only lower what
    is left. ``root`` belongs to one feed and its ``checkpoint_dir``.
    """
    take_batches(cat.product.sparkSession, feed_dir, checkpoint_dir,
                 lambda batch, batch_id: take_sales(cat, root, batch, batch_id), files_per_batch)
    return current_stock(cat, root)
