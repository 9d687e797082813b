"""Best sellers: units ordered over a trailing week, and their cards.

The order-line table is the largest table. It is scanned once, narrowed by a
semi join to the week's receipts (the time bound reaches the receipt scan as
a pushed filter), and summed per product with partial aggregation, so a
product on a tenth of all lines is pre-summed in every map task before the
shuffle. When the catalogue carries the day-partitioned order lines, the week
is read from its eight day partitions instead, with no join at all. The winners are at most ``n`` rows and are broadcast into the card
plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.clock import instant, week_before
from vitrine.functions.ranking import (materialize_small, newest_first, number_small_groups,
                                       top_n, top_n_per_group)
from vitrine.functions.scope import scope_ids, with_scopes
from vitrine.operators.cards import card_products, cards
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import CARD_COLUMNS


def week_units(cat: Catalog, as_of, *, corrected: bool = False) -> DataFrame:
    """Units ordered per product over the week before ``as_of``.

    Default: receipts from ``as_of - 7 days`` on, with no upper bound, NULL
    product ids forming one group and ``units`` NULL when every quantity is.
    ``corrected``: receipts in ``[as_of - 7 days, as_of]``, non-NULL products
    only, ``units`` 0 when no quantity is given.
    """
    units = F.sum("quantity")
    if corrected:
        units = F.coalesce(units, F.lit(0))
    if cat.timed_lines is not None:
        lines = (cat.timed_lines
                 .where(F.col("order_day") >= F.to_date(week_before(as_of)))
                 .where(F.col("timeOrder") >= week_before(as_of)))
        if corrected:
            lines = (lines.where(F.col("order_day") <= F.to_date(instant(as_of)))
                     .where(F.col("timeOrder") <= instant(as_of)))
    else:
        receipts = cat.receipt.where(F.col("timeOrder") >= week_before(as_of))
        if corrected:
            receipts = receipts.where(F.col("timeOrder") <= instant(as_of))
        receipts = receipts.select(F.col("id").alias("receiptId"))
        lines = (cat.detailreceipt.select("receiptId", "productId", "quantity")
                 .join(receipts, "receiptId", "left_semi"))
    if corrected:
        lines = lines.where(F.col("productId").isNotNull())
    return lines.groupBy("productId").agg(units.cast("bigint").alias("units"))


def top_sellers(cat: Catalog, as_of, n: int = 8) -> DataFrame:
    """Top ``n`` products by units since a week before ``as_of`` (later orders count)."""
    order = [F.col("units").desc_nulls_first(), F.col("productId").desc_nulls_last()]
    return top_n(week_units(cat, as_of), order, n).select("position", "productId", "units")


def top_sellers_corrected(cat: Catalog, as_of, n: int = 8) -> DataFrame:
    """Top ``n`` products by units within ``[as_of - 7 days, as_of]``."""
    order = [F.desc("units"), F.desc("productId")]
    return (top_n(week_units(cat, as_of, corrected=True), order, n)
            .select("position", "productId", "units"))


def weekly_best(cat: Catalog, as_of, n: int = 8, scope_id: int | None = None) -> DataFrame:
    """Best-seller cards per category scope, as the shop's entry page builds them.

    The global top ``n`` is taken first, so a scope may show fewer products
    or none. A winner lists in the scope equal to its categoryId (its stock
    then multiplied by the number of category rows, as the shop's bracketing
    of the category condition does) and in the scope of its category's parent.
    """
    # The winners feed several joins; computing them once keeps the order
    # lines to a single scan.
    winners = materialize_small(top_sellers(cat, as_of, n).select("productId", "units"))
    winner_ids = winners.select(F.col("productId").alias("id"))
    products = card_products(cat).join(winner_ids, "id", "left_semi")
    priced = cards(cat, as_of, products=products, only=winner_ids)

    category = cat.category.where(F.col("id").isNotNull())
    scopes = scope_ids(cat.category)
    placed = cat.product.select("id", "categoryId").join(
        winners.select(F.col("productId").alias("id")), "id", "left_semi")
    direct = (placed.join(scopes, placed["categoryId"] == scopes["scope_id"], "inner")
              .select("id", "scope_id", F.lit(True).alias("_direct")))
    parents = category.select(F.col("id").alias("_cat"), F.col("parentsId").alias("scope_id"))
    via_parent = (placed.join(parents, placed["categoryId"] == parents["_cat"], "inner")
                  .join(scopes, "scope_id", "left_semi")
                  .where(F.col("scope_id") != F.col("categoryId"))
                  .select("id", "scope_id", F.lit(False).alias("_direct")))
    placements = direct.unionByName(via_parent)
    if scope_id is not None:
        placements = placements.where(F.col("scope_id") == F.lit(scope_id))
    category_rows = cat.category.agg(F.count(F.lit(1)).alias("_rows"))

    rows = (priced.join(placements, "id", "inner")
            .join(winners.withColumnRenamed("productId", "id"), "id", "inner")
            .crossJoin(category_rows)
            .withColumn("qty", F.when(F.col("_direct"), F.col("qty") * F.col("_rows"))
                        .otherwise(F.col("qty")).cast("bigint")))
    order = [F.col("units").desc_nulls_first(), *newest_first()]
    # At most n winners, each with one card per distinct running discount.
    ranked = number_small_groups(rows, ["scope_id"], order)
    return ranked.select("scope_id", "position", *CARD_COLUMNS, "units")


def weekly_best_corrected(cat: Catalog, as_of, n: int = 8) -> DataFrame:
    """Top ``n`` listable products per scope by units within the closed week."""
    units = week_units(cat, as_of, corrected=True).withColumnRenamed("productId", "id")
    sold = card_products(cat, "categoryId").join(units, "id", "inner")
    priced = cards(cat, as_of, corrected=True, products=sold, keep=["categoryId", "units"])
    scoped = with_scopes(priced, cat.category)
    ranked = top_n_per_group(scoped, ["scope_id"], [F.desc("units"), F.desc("id")], n)
    return ranked.select("scope_id", "position", *CARD_COLUMNS, "units")
