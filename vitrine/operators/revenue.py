"""What orders brought in, at the prices in force when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dims import dimension
from vitrine.functions.pricing import sale_price_or_null
from vitrine.functions.spread import dealt
from vitrine.operators.history import order_tasks
from vitrine.sources.catalog import Catalog


def _price_list(cat: Catalog) -> DataFrame:
    """Per product: list price, category and the windows in which its promotions cut the price."""
    windows = cat.salespromotion.where(F.col("discount").isNotNull()).select(
        F.col("id").alias("salesId"), F.struct("timeStart", "timeEnd", "discount").alias("window"))
    offers = (cat.productsales.where(F.col("productId").isNotNull()).join(dimension(windows), "salesId")
              .groupBy(F.col("productId").alias("id")).agg(F.collect_set("window").alias("windows")))
    return (cat.product.select("id", "price", "categoryId").join(offers, "id", "left")
            .withColumnRenamed("id", "productId"))


def revenue_report(cat: Catalog) -> DataFrame:
    """Per order day and category: order lines, orders, units, their value at list price and the revenue.

    A line sells at the list price less the highest discount of the promotions linked
    to its product that ran at the order's time. Lines without a quantity or a list
    price count as ``unvalued_lines`` only; lines without a known product or
    category share the NULL category.

    Lines are summed per receipt and product where they meet their receipt, so the
    join with the products moves fewer rows, and a best seller's are split at run time.
    A receipt's lines of one category are summed next; orders are then plain row counts.
    """
    tasks = order_tasks(cat)
    if cat.timed_lines is not None:
        lines = dealt(cat.timed_lines.where(F.col("timeOrder").isNotNull()), tasks, "receiptId")
    else:
        times = cat.receipt.where(F.col("timeOrder").isNotNull()).select(F.col("id").alias("receiptId"), "timeOrder")
        at_once = None if cat.bucketed else tasks
        lines = dealt(cat.detailreceipt.where(F.col("receiptId").isNotNull()), at_once, "receiptId").join(
            dealt(times, at_once, "receiptId"), "receiptId")
    bought = (lines.groupBy("receiptId", "productId", "timeOrder")
              .agg(F.count(F.lit(1)).alias("lines"), F.count("quantity").alias("counted"),
                   F.sum("quantity").alias("units")))
    running = F.filter("windows", lambda w: (w.timeStart <= F.col("timeOrder")) & (w.timeEnd >= F.col("timeOrder")))
    discount = F.coalesce(F.array_max(F.transform(running, lambda w: w.discount)), F.lit(0))
    units = F.when(F.col("price").isNotNull(), F.col("units")).cast("decimal(19,0)")
    valued = bought.join(_price_list(cat), "productId", "left").select(
        "receiptId", "timeOrder", "categoryId", "lines",
        (F.col("lines") - F.when(F.col("price").isNotNull(), F.col("counted")).otherwise(0)).alias("unvalued_lines"),
        units.alias("units"), (units * F.col("price")).alias("list_value"),
        (units * sale_price_or_null(discount, F.col("price"))).alias("revenue"))
    sums = ["lines", "unvalued_lines", "units", "list_value", "revenue"]
    orders = dealt(valued, tasks, "receiptId").groupBy("receiptId", "timeOrder", "categoryId").agg(*[F.sum(c).alias(c) for c in sums])
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    return (orders.groupBy(F.to_date("timeOrder").alias("order_day"), "categoryId")
            .agg(total("lines", "bigint"), F.count(F.lit(1)).alias("orders"), total("unvalued_lines", "bigint"),
                 total("units", "bigint"), total("list_value", "decimal(38,2)"), total("revenue", "decimal(38,4)")))
