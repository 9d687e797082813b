"""Catalogue health reports: stock-outs, broken references, duplicates and
promotion links that split or multiply listing cards.

Reference checks first collapse the child column to (value, rows) with a
partial aggregation, so a hot value (one product on a tenth of all order
lines) becomes a single row before the anti join with the parent ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dims import dimension
from vitrine.functions.pricing import running_promotions
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import TABLE_KEYS, TABLES

# Each reference between the tables: child table, column, parent table.
RELATIONS: tuple[tuple[str, str, str], ...] = (
    ("product", "categoryId", "category"),
    ("category", "parentsId", "category"),
    ("variation", "productId", "product"),
    ("variation", "colorId", "color"),
    ("size_stock", "variantId", "variation"),
    ("variant_image", "variantId", "variation"),
    ("productsales", "productId", "product"),
    ("productsales", "salesId", "salespromotion"),
    ("productcollection", "productId", "product"),
    ("productcollection", "collectionId", "collections"),
    ("detailreceipt", "receiptId", "receipt"),
    ("detailreceipt", "productId", "product"),
)


def stockout_report(cat: Catalog) -> DataFrame:
    """Products without positive total stock, with the reason."""
    stock = (cat.size_stock.where(F.col("variantId").isNotNull())
             .groupBy(F.col("variantId").alias("vid"))
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty")))
    per_product = (cat.variation.where(F.col("productId").isNotNull())
                   .select(F.col("id").alias("vid"), F.col("productId").alias("id"))
                   .join(stock, "vid", "left").groupBy("id")
                   .agg(F.count(F.lit(1)).alias("_variants"), F.sum("_rows").alias("_rows"),
                        F.sum("_qty").alias("_qty")))
    rows = cat.product.select("id", "categoryId").join(per_product, "id", "left")
    status = (F.when(F.col("_variants").isNull(), F.lit("no_variant"))
              .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("no_size_rows"))
              .when(F.col("_qty").isNull() | (F.col("_qty") <= 0), F.lit("no_stock")))
    qty = F.when(F.coalesce(F.col("_rows"), F.lit(0)) > 0, F.col("_qty"))
    return (rows.select("id", "categoryId", status.alias("status"),
                        qty.cast("bigint").alias("qty"))
            .where(F.col("status").isNotNull()))


def _relation_row(cat: Catalog, child: str, column: str, parent: str) -> DataFrame:
    """One pass over the child column: (value, rows), flagged against the parent ids."""
    values = (cat.table(child).groupBy(F.col(column).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    parents = (cat.table(parent).where(F.col("id").isNotNull())
               .select(F.col("id").alias("_v")).distinct().withColumn("_known", F.lit(True)))
    flagged = values.join(parents, "_v", "left")
    root = (F.col("_v") == 0) if (child, column) == ("category", "parentsId") else F.lit(False)
    orphan = F.col("_v").isNotNull() & F.col("_known").isNull() & ~root
    return flagged.agg(
        F.lit(f"{child}.{column}").alias("relation"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("orphan_refs"),
        F.count_if(orphan).cast("bigint").alias("orphan_values"))


def referential_integrity_report(cat: Catalog) -> DataFrame:
    """Per reference: child rows, NULL references, orphan rows and orphan values."""
    return reduce(DataFrame.unionByName,
                  [_relation_row(cat, *relation) for relation in RELATIONS])


def _duplicate_row(cat: Catalog, name: str) -> DataFrame:
    """Keys are counted first; only rows whose key repeats are compared as a whole."""
    rows, keys = cat.table(name), TABLE_KEYS[name]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = F.col("_rows") > 1
    per_key = counts.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(~repeated).alias("_single"),
        F.count_if(repeated).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("rows_on_repeated_keys"))
    again = counts.where(repeated).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same_key = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    distinct = rows.join(again, same_key, "left_semi").distinct().agg(F.count(F.lit(1)).alias("_several"))
    return per_key.crossJoin(distinct).select(
        F.lit(name).alias("table_name"), "row_count",
        (F.col("_single") + F.col("_several")).cast("bigint").alias("distinct_rows"),
        "repeated_keys", "rows_on_repeated_keys")


def duplicate_rows_report(cat: Catalog) -> DataFrame:
    """Per table: rows, distinct whole rows, repeated key values and their rows."""
    return reduce(DataFrame.unionByName, [_duplicate_row(cat, name) for name in TABLES])


def promotion_conflicts(cat: Catalog, as_of) -> DataFrame:
    """Products with two or more promotion links, and how they split the cards."""
    active = running_promotions(cat.salespromotion, as_of).withColumn("_active", F.lit(True))
    links = (cat.productsales.where(F.col("productId").isNotNull())
             .join(dimension(active), "salesId", "left")
             .withColumn("_active", F.coalesce("_active", F.lit(False))))
    effective = F.when(F.col("_active"), F.col("discount"))
    shared_null = F.max(F.when(effective.isNull(), F.lit(1)).otherwise(F.lit(0)))
    return (links.groupBy("productId")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.countDistinct("salesId").alias("promotions"),
                 F.count_if(F.col("_active")).alias("active_links"),
                 F.countDistinct(effective).alias("active_discounts"),
                 shared_null.alias("_null"))
            .where(F.col("links") >= 2)
            .select("productId", F.col("links").cast("bigint"),
                    F.col("promotions").cast("bigint"),
                    F.col("active_links").cast("bigint"),
                    (F.col("links") - F.col("active_links")).cast("bigint")
                    .alias("inactive_links"),
                    F.col("active_discounts").cast("bigint"),
                    (F.col("active_discounts") + F.col("_null")).cast("bigint").alias("cards")))


def promotion_overlap_calendar(cat: Catalog, first_day, last_day) -> DataFrame:
    """Per midnight D from ``first_day`` to ``last_day``: how promotions overlap.

    A promotion runs at D when timeStart <= D <= timeEnd (visibility
    ignored). ``running`` counts those promotions; ``linked_products`` the
    distinct products linked to one of them; ``multi_link_products`` products
    with two or more link rows to running promotions (repeats count, so they
    multiply listing stock); ``split_products`` products whose running links
    carry two or more distinct discounts (so they list as several cards).
    Each promotion's running midnights are exploded directly, so no range
    join is needed; the result has one row per day of the range.
    """
    spark = cat.spark
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    start_day = F.to_date("timeStart")
    first = F.when(F.col("timeStart") == start_day.cast("timestamp_ntz"), start_day) \
        .otherwise(F.date_add(start_day, 1))
    running = (cat.salespromotion
               .where(F.col("timeStart").isNotNull() & F.col("timeEnd").isNotNull())
               .select(F.col("id").alias("salesId"), "discount", first.alias("_from"),
                       F.to_date("timeEnd").alias("_to"))
               .where(F.col("_from") <= F.col("_to"))
               .select("salesId", "discount",
                       F.explode(F.sequence("_from", "_to")).alias("day"))
               .where(F.col("day").between(F.lit(first_day), F.lit(last_day))))
    per_day = running.groupBy("day").agg(F.count(F.lit(1)).alias("running"))
    # products with the same links overlap alike
    links = (cat.productsales.where(F.col("productId").isNotNull() & F.col("salesId").isNotNull())
             .groupBy("productId", "salesId").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("productId").agg(F.sort_array(F.collect_list(F.struct("salesId", "n"))).alias("links"))
             .groupBy("links").agg(F.count(F.lit(1)).alias("_products")))
    alike = (links.select("links", "_products", F.explode("links").alias("_l"))
             .select("links", "_products", "_l.salesId", "_l.n").join(running, "salesId")
             .groupBy("day", "links", "_products")
             .agg(F.sum("n").alias("_links"), F.countDistinct("discount").alias("_discounts")))
    total = lambda when: F.sum(F.when(when, F.col("_products")).otherwise(0))
    products = alike.groupBy("day").agg(
        F.sum("_products").alias("linked_products"),
        total(F.col("_links") >= 2).alias("multi_link_products"),
        total(F.col("_discounts") >= 2).alias("split_products"))
    return (days.join(per_day, "day", "left").join(products, "day", "left")
            .select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("running", "linked_products", "multi_link_products",
                                       "split_products")]))
