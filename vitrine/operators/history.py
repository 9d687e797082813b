"""Order-history rollups: daily units, ranking history, weekly category units,
promotion effect and approximate breadth measures.

Order lines are first collapsed per (receipt, product) right after their
join with the receipts: the join already partitions lines by receipt, so this
aggregation needs no extra shuffle, turns repeated lines into counts and makes
"distinct orders" a plain row count later on. The remaining aggregations are
partial (map-side) sums, so a product on a tenth of all lines is pre-summed
in every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.clock import instant
from vitrine.functions.ranking import top_n, top_n_per_group
from vitrine.functions.scope import with_scopes
from vitrine.functions.spread import dealt, tasks_for
from vitrine.operators.sales import week_units
from vitrine.sources.catalog import Catalog


def order_tasks(cat: Catalog) -> int | None:
    """Partitions for steps over all order lines, see :func:`~vitrine.functions.spread.tasks_for`."""
    return tasks_for(*([cat.detailreceipt, cat.receipt] if cat.timed_lines is None else [cat.timed_lines]))


def dated_lines(cat: Catalog, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """Order lines with a product and a known order time, ``timeOrder``.

    ``start`` and ``end`` bound the order time, both inclusive; with day-partitioned
    order lines in the catalogue they also prune whole days. Given ``tasks``, the lines lie
    in so many partitions by receipt.
    """
    if cat.timed_lines is not None:
        lines = cat.timed_lines.where(F.col("timeOrder").isNotNull())
        if start is not None:
            lines = lines.where((F.col("order_day") >= F.to_date(start))
                                & (F.col("timeOrder") >= start))
        if end is not None:
            lines = lines.where((F.col("order_day") <= F.to_date(end))
                                & (F.col("timeOrder") <= end))
        return dealt(lines.where(F.col("productId").isNotNull()), tasks, "receiptId")
    rc = cat.receipt.where(F.col("timeOrder").isNotNull())
    if start is not None:
        rc = rc.where(F.col("timeOrder") >= start)
    if end is not None:
        rc = rc.where(F.col("timeOrder") <= end)
    rc = rc.select(F.col("id").alias("receiptId"), "timeOrder")
    lines = cat.detailreceipt.where(F.col("productId").isNotNull() & F.col("receiptId").isNotNull())
    if cat.bucketed:
        return lines.join(rc, "receiptId", "inner")
    return dealt(lines, tasks, "receiptId").join(dealt(rc, tasks, "receiptId"), "receiptId", "inner")


def order_facts(cat: Catalog, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """Per (receipt, product) of :func:`dated_lines`: ``timeOrder``, ``lines``, ``units``.

    ``units`` sums non-NULL quantities (0 if none).
    """
    return (dated_lines(cat, start, end, tasks).groupBy("receiptId", "productId", "timeOrder")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))


def daily_units_by_product(cat: Catalog) -> DataFrame:
    """Units, lines and distinct orders per product per calendar day of order."""
    tasks = order_tasks(cat)
    facts = order_facts(cat, tasks=tasks).withColumn("order_day", F.to_date("timeOrder"))
    return (dealt(facts, tasks, "order_day", "productId").groupBy("order_day", "productId")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.count(F.lit(1)).cast("bigint").alias("orders"),
                 F.sum("units").cast("bigint").alias("units")))


def weekly_best_history(cat: Catalog, first_day: dt.date, last_day: dt.date,
                        n: int = 8) -> DataFrame:
    """Top ``n`` of the closed week ``[D - 7 days, D]`` for every midnight D in range.

    Each (day, product) rollup row feeds the seven following midnights; lines
    placed exactly at midnight also feed that same midnight, the inclusive
    upper end of its window.
    """
    lo, hi = instant(first_day) - F.expr("INTERVAL 7 DAYS"), instant(last_day)
    tasks = order_tasks(cat)
    facts = order_facts(cat, lo, hi, tasks).withColumn("order_day", F.to_date("timeOrder"))
    midnight = F.col("timeOrder") == F.col("order_day").cast("timestamp_ntz")
    per_day = dealt(facts, tasks, "order_day", "productId").groupBy("order_day", "productId").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum(F.when(midnight, F.col("lines")).otherwise(0)).alias("mid_lines"),
        F.sum(F.when(midnight, F.col("units")).otherwise(0)).alias("mid_units"))
    following = F.transform(
        F.sequence(F.lit(1), F.lit(7)),
        lambda k: F.struct(F.date_add("order_day", k).alias("as_of_day"),
                           F.col("lines").alias("lines"), F.col("units").alias("units")))
    same_midnight = F.array(F.struct(F.col("order_day").alias("as_of_day"),
                                     F.col("mid_lines").alias("lines"),
                                     F.col("mid_units").alias("units")))
    feeds = F.when(F.col("mid_lines") > 0, F.concat(following, same_midnight)) \
        .otherwise(following)
    # a product has a row a day by now, so its days can meet in one task
    days = (dealt(per_day, tasks, "productId", times=7).select("productId", F.explode(feeds).alias("_f"))
            .select(F.col("_f.as_of_day").alias("as_of_day"), "productId",
                    F.col("_f.lines").alias("lines"), F.col("_f.units").alias("units"))
            .where(F.col("as_of_day").between(F.lit(first_day), F.lit(last_day)))
            .groupBy("as_of_day", "productId")
            .agg(F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units"))
            .where(F.col("lines") > 0))
    ranked = top_n_per_group(days, ["as_of_day"], [F.desc("units"), F.desc("productId")], n)
    return ranked.select("as_of_day", "position", "productId", "units")


def category_weekly_units(cat: Catalog) -> DataFrame:
    """Lines, units and distinct products per scope per week (weeks start on Monday)."""
    tasks = order_tasks(cat)
    facts = order_facts(cat, tasks=tasks).withColumn("week_start", F.to_date(F.date_trunc("week",
                                                                             "timeOrder")))
    per_product = (dealt(facts, tasks, "productId", "week_start").groupBy("productId", "week_start")
                   .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units")))
    placed = cat.product.select(F.col("id").alias("productId"), "categoryId")
    scoped = with_scopes(dealt(per_product, tasks, "productId").join(dealt(placed, tasks, "productId"), "productId", "inner"),
                         cat.category)
    return (scoped.groupBy("scope_id", "week_start")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count(F.lit(1)).cast("bigint").alias("products")))


#: Parts that the order lines of one product are split into.
LINE_SALTS = 16


def promotion_units(cat: Catalog) -> DataFrame:
    """Per promotion: linked products, and lines, orders and units of those
    products ordered while the promotion ran (both ends inclusive)."""
    links = (cat.productsales.where(F.col("productId").isNotNull() & F.col("salesId").isNotNull())
             .select("salesId", "productId").distinct())
    linked = links.groupBy(F.col("salesId").alias("sales_id")).agg(
        F.count(F.lit(1)).alias("linked_products"))
    windows = (cat.salespromotion
               .where(F.col("timeStart").isNotNull() & F.col("timeEnd").isNotNull()
                      & (F.col("timeStart") <= F.col("timeEnd")))
               .select(F.col("id").alias("salesId"), "timeStart", "timeEnd"))
    offers = links.join(windows, "salesId", "inner")
    tasks = order_tasks(cat)
    facts = order_facts(cat, tasks=tasks)
    if tasks is None:
        facts = facts.join(offers.select("productId").distinct(), "productId", "left_semi")
    # a product on a tenth of all lines meets its few offers in many tasks
    salted = offers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(LINE_SALTS - 1))))
    facts = facts.withColumn("_salt", F.pmod(F.xxhash64("receiptId"), F.lit(LINE_SALTS)))
    hits = (dealt(facts, tasks, "productId", "_salt").join(dealt(salted, tasks, "productId", "_salt"), ["productId", "_salt"], "inner")
            .where(F.col("timeOrder").between(F.col("timeStart"), F.col("timeEnd"))))
    # an order is one row per promotion, then a plain count
    per_order = (dealt(hits, tasks, "salesId", "receiptId").groupBy(F.col("salesId").alias("sales_id"), "receiptId")
                 .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units")))
    sold = per_order.groupBy("sales_id").agg(F.sum("lines").alias("lines"), F.count("receiptId").alias("orders"),
                                             F.sum("units").alias("units"))
    return (cat.salespromotion.select(F.col("id").alias("sales_id"))
            .join(linked, "sales_id", "left").join(sold, "sales_id", "left")
            .select("sales_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("linked_products", "lines", "orders", "units")]))


def top_sellers_approx(cat: Catalog, as_of, n: int = 8) -> DataFrame:
    """Top ``n`` sellers of the closed week with ``units_estimate``.

    The per-product sums are exact: partial aggregation keeps the shuffle at
    one row per product per task, and the output is bounded by the
    catalogue, so the exact answer already meets any error bound.
    """
    units = week_units(cat, as_of, corrected=True)
    ranked = top_n(units, [F.desc("units"), F.desc("productId")], n)
    return ranked.select("position", "productId", F.col("units").alias("units_estimate"))


def distinct_products_sold_approx(cat: Catalog, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products ordered per day (HyperLogLog++, ``rsd`` error)."""
    lines = dated_lines(cat, tasks=order_tasks(cat)).select("productId", F.to_date("timeOrder").alias("order_day"))
    return (lines.groupBy("order_day")
            .agg(F.approx_count_distinct("productId", rsd).cast("double")
                 .alias("products_estimate")))
