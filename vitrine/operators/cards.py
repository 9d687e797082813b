"""The priced product card, the relation behind every product listing.

A card shows a product's list and sale price, its stock (``qty``) and its
number of colour variants (``color``). The shop's listing query joins
products to variants, stock rows and promotion links and sums stock after all
joins, so every one-to-many join multiplies the stock. Here each side is
aggregated on its own key first and the multiplicities are applied as
weights, which gives the same rows without materializing the fan-out:

* ``S``: stock of the product's selected variants (a variant counts when it
  has at least one selected stock row),
* ``L``: number of promotion links carrying the same effective discount
  (1 for a product without links),
* ``qty = S x L`` (listings may add a further weight of their own).

``corrected=True`` gives the one-card-per-product form: the best active
discount and stock that promotion links do not multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dims import dimension
from vitrine.functions.pricing import running_promotions, sale_price
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import CARD_COLUMNS

# How a list of size labels acts on stock rows.
SIZES_WEIGHT = "weight"      # every row stays; a variant's stock is multiplied by
                             # max(1, number of its rows whose size is listed)
SIZES_RESTRICT = "restrict"  # only rows whose size is listed count


def variant_stock(size_stock: DataFrame, *, sizes: Sequence[int] | None = None,
                  size_rule: str = SIZES_WEIGHT, size: int | None = None) -> DataFrame:
    """Per variant: ``vrows`` stock rows counted and ``vqty`` their weighted stock."""
    rows = size_stock.where(F.col("variantId").isNotNull())
    if size is not None:
        rows = rows.where(F.col("size") == F.lit(size))
    listed = list(sizes or [])
    if listed and size_rule == SIZES_RESTRICT:
        rows = rows.where(F.col("size").isin(listed))
    weight = F.lit(1)
    if listed and size_rule == SIZES_WEIGHT:
        matches = F.count_if(F.coalesce(F.col("size").isin(listed), F.lit(False)))
        weight = F.greatest(F.lit(1), matches)
    return rows.groupBy("variantId").agg(F.count(F.lit(1)).alias("vrows"),
                                         (F.sum("quantity") * weight).alias("vqty"))


def product_stock(cat: Catalog, *, colors: Sequence[int] | None = None,
                  sizes: Sequence[int] | None = None, size_rule: str = SIZES_WEIGHT,
                  size: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """Per listable product: ``qty`` (S) and ``color`` (all its variant rows).

    A product is listable when one of its selected variants (colour in
    ``colors``, or any) has at least one counted stock row. ``only`` is a
    small frame of product ``id`` values (a top-n, say): variants and stock
    rows are narrowed to those products before any aggregation.
    """
    unfiltered = not colors and not sizes and size is None
    if unfiltered and only is None and cat.product_stock is not None:
        return cat.product_stock.select("id", "color", "qty")
    variants = (cat.variation.where(F.col("productId").isNotNull())
                .select(F.col("id").alias("variantId"), "productId", "colorId"))
    size_rows = cat.size_stock
    if only is not None:
        ids = F.broadcast(only.select(F.col("id").alias("productId")).distinct())
        variants = variants.join(ids, "productId", "left_semi")
        size_rows = size_rows.join(variants.select("variantId"), "variantId", "left_semi")
    stock = variant_stock(size_rows, sizes=sizes, size_rule=size_rule, size=size)
    picked: Column = (F.coalesce(F.col("colorId").isin(list(colors)), F.lit(False))
                      if colors else F.lit(True))
    counted = picked & F.coalesce(F.col("vrows") > 0, F.lit(False))
    return (variants.join(stock, "variantId", "left")
            .groupBy(F.col("productId").alias("id"))
            .agg(F.count(F.lit(1)).alias("color"),
                 F.sum(F.when(counted, F.lit(1)).otherwise(F.lit(0))).alias("_counted"),
                 F.sum(F.when(counted, F.col("vqty"))).alias("qty"))
            .where(F.col("_counted") > 0)
            .drop("_counted"))


def link_offers(cat: Catalog, as_of) -> DataFrame:
    """Per product and effective discount ``d``: ``links``, the link rows carrying it.

    A link carries the linked promotion's discount when that promotion exists
    and runs at ``as_of``, else NULL. Repeated links each count.
    """
    links = cat.productsales.where(F.col("productId").isNotNull()).select("productId", "salesId")
    active = running_promotions(cat.salespromotion, as_of)
    return (links.join(dimension(active), "salesId", "left")
            .groupBy(F.col("productId").alias("id"), F.col("discount").alias("d"))
            .agg(F.count(F.lit(1)).alias("links")))


def best_offers(cat: Catalog, as_of) -> DataFrame:
    """Per product with a running promotion: ``d``, its highest non-NULL discount."""
    links = cat.productsales.where(F.col("productId").isNotNull()).select("productId", "salesId")
    active = running_promotions(cat.salespromotion, as_of).where(F.col("discount").isNotNull())
    return (links.join(dimension(active), "salesId", "inner")
            .groupBy(F.col("productId").alias("id"))
            .agg(F.max("discount").alias("d")))


def card_products(cat: Catalog, *extra: str) -> DataFrame:
    """Product columns a card copies, plus any ``extra`` product columns."""
    return cat.product.select("id", "name", "price", F.col("img").alias("img_url"), *extra)


def price_cards(listed: DataFrame, offers: DataFrame, *, weighted: bool,
                keep: Sequence[str] = ()) -> DataFrame:
    """Cards from listed products (id, name, price, img_url, qty, color) and offers.

    With ``weighted`` the offers carry ``links`` and multiply ``qty``; a
    product without offers keeps one unpromoted card.
    """
    qty = F.col("qty")
    if weighted:
        qty = qty * F.coalesce(F.col("links"), F.lit(1))
    return priced(listed.join(offers, "id", "left"), qty, keep)


def priced(listed: DataFrame, qty: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Card columns of rows that carry their offered discount ``d`` (NULL: none)."""
    return listed.select(
        "id", "name", "price", "img_url", qty.cast("bigint").alias("qty"),
        F.col("color").cast("bigint").alias("color"),
        F.col("d").isNotNull().alias("promoted"),
        F.coalesce(F.col("d"), F.lit(0)).cast("int").alias("discount"),
        sale_price(F.col("d"), F.col("price")).alias("salePrice"), *keep)


def cards(cat: Catalog, as_of, *, corrected: bool = False, products: DataFrame | None = None,
          colors: Sequence[int] | None = None, sizes: Sequence[int] | None = None,
          size: int | None = None, keep: Sequence[str] = (),
          only: DataFrame | None = None) -> DataFrame:
    """Priced cards of ``products`` (default: every product) at ``as_of``.

    ``products`` may be any subset of ``card_products(cat)`` rows, already
    narrowed by scope or price so that the narrowing happens before the
    joins. ``colors`` keeps only variants of those colours in the stock;
    ``sizes`` weights stock (the shop's listing) or, when ``corrected``,
    restricts it; ``size`` restricts stock to one size label. Columns named
    in ``keep`` are carried over from ``products``. ``only``, a small frame
    of product ids, narrows the stock aggregation to those products.
    """
    base = products if products is not None else card_products(cat)
    stock = product_stock(cat, colors=colors, sizes=sizes, size=size, only=only,
                          size_rule=SIZES_RESTRICT if corrected else SIZES_WEIGHT)
    listed = base.join(stock, "id", "inner")
    offers = best_offers(cat, as_of) if corrected else link_offers(cat, as_of)
    return price_cards(listed, offers, weighted=not corrected, keep=keep)


def product_cards(cat: Catalog, as_of) -> DataFrame:
    """The shop's card relation: one card per product and effective discount."""
    return cards(cat, as_of).select(*CARD_COLUMNS)


def product_cards_corrected(cat: Catalog, as_of) -> DataFrame:
    """One card per listable product at its best running discount."""
    return cards(cat, as_of, corrected=True).select(*CARD_COLUMNS)


def write_product_stock(cat: Catalog, path: str) -> DataFrame:
    """Write per-product stock (``id, color, qty``) once, for listings to share.

    Load the catalogue with ``stock_dir=path`` afterwards; the table must be
    rewritten whenever the stock rows or variants change.
    """
    stock = product_stock(cat).select("id", F.col("color").cast("bigint"),
                                      F.col("qty").cast("bigint"))
    stock.write.mode("overwrite").parquet(path)
    return cat.spark.read.parquet(path)
