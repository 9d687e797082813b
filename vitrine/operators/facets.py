"""Facet values and price bounds for the filter page, globally and per scope.

Per-scope facets pre-aggregate the large stock and variant tables on their
own keys before they meet the (at most two per category) scope rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dims import dimension
from vitrine.functions.scope import scope_ids, with_scopes
from vitrine.sources.catalog import Catalog

QUANTILES = (0.25, 0.5, 0.75)


def size_facet(cat: Catalog) -> DataFrame:
    """Every distinct size label of the stock rows, NULL included."""
    return cat.size_stock.select("size").distinct()


def color_facet(cat: Catalog) -> DataFrame:
    """Every colour row, used or not."""
    return cat.color.select("id", "name")


def max_price(cat: Catalog) -> DataFrame:
    """One row: the highest list price (NULL when no price is set)."""
    return cat.product.agg(F.max("price").alias("maxPrice"))


def variant_stock(cat: Catalog) -> DataFrame:
    """Per variant: colour name, number of stock rows and summed stock."""
    stock = (cat.size_stock.where(F.col("variantId").isNotNull())
             .groupBy(F.col("variantId").alias("variant_id"))
             .agg(F.count(F.lit(1)).alias("size_rows"), F.sum("quantity").alias("qty")))
    colors = cat.color.select(F.col("id").alias("colorId"), F.col("name").alias("color_name"))
    return (cat.variation.select(F.col("id").alias("variant_id"), "productId", "colorId")
            .join(stock, "variant_id", "left").join(dimension(colors), "colorId", "left")
            .select("variant_id", "productId", "colorId", "color_name",
                    F.coalesce("size_rows", F.lit(0)).cast("bigint").alias("size_rows"),
                    F.col("qty").cast("bigint").alias("qty")))


def category_price_range(cat: Catalog) -> DataFrame:
    """Per scope: products placed in it and their lowest and highest list price."""
    per_category = (cat.product.where(F.col("categoryId").isNotNull())
                    .groupBy("categoryId")
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("price").alias("_lo"),
                         F.max("price").alias("_hi")))
    per_scope = (with_scopes(per_category, cat.category).groupBy("scope_id")
                 .agg(F.sum("_n").alias("_n"), F.min("_lo").alias("min_price"),
                      F.max("_hi").alias("max_price")))
    return (scope_ids(cat.category).join(per_scope, "scope_id", "left")
            .select("scope_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("products"),
                    "min_price", "max_price"))


def category_size_facet(cat: Catalog) -> DataFrame:
    """Per scope and size label: stock rows of its products and their summed stock."""
    per_variant = (cat.size_stock.where(F.col("size").isNotNull() & F.col("variantId").isNotNull())
                   .groupBy("variantId", "size")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty")))
    variants = cat.variation.select(F.col("id").alias("variantId"), "productId")
    per_product = (per_variant.join(variants, "variantId", "inner")
                   .groupBy("productId", "size")
                   .agg(F.sum("_rows").alias("_rows"), F.sum("_qty").alias("_qty")))
    placed = cat.product.select(F.col("id").alias("productId"), "categoryId")
    scoped = with_scopes(per_product.join(placed, "productId", "inner"), cat.category)
    return (scoped.groupBy("scope_id", "size")
            .agg(F.sum("_rows").cast("bigint").alias("stock_rows"),
                 F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("qty")))


def category_color_facet(cat: Catalog) -> DataFrame:
    """Per scope and known colour: number of its products with a variant of it."""
    colors = cat.color.select(F.col("id").alias("color_id"), "name")
    carried = (cat.variation.where(F.col("colorId").isNotNull() & F.col("productId").isNotNull())
               .select("productId", F.col("colorId").alias("color_id")).distinct()
               .join(dimension(colors.select("color_id")), "color_id", "left_semi"))
    placed = cat.product.select(F.col("id").alias("productId"), "categoryId")
    scoped = with_scopes(carried.join(placed, "productId", "inner"), cat.category)
    # (product, colour) pairs are distinct and a product lists once per scope.
    return (scoped.groupBy("scope_id", "color_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("products"))
            .join(colors, "color_id", "inner")
            .select("scope_id", "color_id", "name", "products"))


def price_quantiles_approx(cat: Catalog, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of list price per scope (a value of the scope's prices).

    ``percentile_approx`` keeps a mergeable quantile summary per scope, so
    the work is partial aggregation; its rank error is at most ``1/accuracy``
    of the scope's price count.
    """
    priced = cat.product.where(F.col("price").isNotNull()).select("categoryId", "price")
    scoped = with_scopes(priced, cat.category)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_scope = scoped.groupBy("scope_id").agg(
        F.percentile_approx("price", qs, accuracy).alias("_p"))
    return per_scope.select(
        "scope_id",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_p").alias("price"))).alias("_z")
    ).select("scope_id", F.col("_z.q").cast("double").alias("q"),
             F.col("_z.price").cast("decimal(12,2)").alias("price"))


def product_size_matrix(cat: Catalog) -> DataFrame:
    """Stock per product, colour and size label: the grid of the stock page.

    One row per (product, colour, size) found in the stock rows of the
    product's variants; zero and negative stock are kept, NULL sizes and
    colours form their own rows. ``variants`` counts the variants
    contributing, ``stock_rows`` their stock rows, ``qty`` the summed stock
    (NULL when every quantity is NULL).
    """
    per_variant = (cat.size_stock.where(F.col("variantId").isNotNull())
                   .groupBy("variantId", "size")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty")))
    variants = (cat.variation.where(F.col("productId").isNotNull())
                .select(F.col("id").alias("variantId"), "productId", "colorId"))
    colors = cat.color.select(F.col("id").alias("colorId"), F.col("name").alias("color_name"))
    return (per_variant.join(variants, "variantId", "inner")
            .groupBy("productId", "colorId", "size")
            .agg(F.count(F.lit(1)).cast("bigint").alias("variants"),
                 F.sum("_rows").cast("bigint").alias("stock_rows"),
                 F.sum("_qty").cast("bigint").alias("qty"))
            .join(dimension(colors), "colorId", "left")
            .select("productId", "colorId", "color_name", "size", "variants", "stock_rows", "qty"))


def low_stock_sizes(cat: Catalog, max_units: int = 3) -> DataFrame:
    """Per scope, the products' colours and sizes with 1 to ``max_units`` units left.

    Stock of one colour and size adds up over a product's variants, negative
    quantities included; a NULL colour or size is a value of its own.
    """
    nearly_out = (product_size_matrix(cat).where((F.col("qty") > 0) & (F.col("qty") <= F.lit(max_units)))
                  .select("productId", "colorId", "color_name", "size", "qty"))
    placed = cat.product.select(F.col("id").alias("productId"), "categoryId")
    scoped = with_scopes(nearly_out.join(placed, "productId", "inner"), cat.category)
    return scoped.select("scope_id", "productId", "colorId", "color_name", "size", "qty")
