"""Sale-price timelines: when each promoted product's best discount changes.

Every product has at most one interval per promotion, and promotions are a
dimension, so the per-product work (its change points, their segments and
the discounts covering each) is bounded by the promotion count however large
the catalogue grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.clock import instant
from vitrine.functions.dims import dimension
from vitrine.functions.pricing import sale_price_or_null
from vitrine.sources.catalog import Catalog


def sale_price_timeline(cat: Catalog, range_start, range_end) -> DataFrame:
    """Maximal half-open intervals of constant best discount within the range.

    A promotion with a discount and both bounds is active on
    ``[timeStart, timeEnd + 1 microsecond)``. Products qualify when linked to
    at least one existing promotion; intervals without an active promotion
    carry a NULL discount and sale price.
    """
    rs, re_ = instant(range_start), instant(range_end)
    promotions = cat.salespromotion.where(F.col("id").isNotNull())
    links = (cat.productsales.where(F.col("productId").isNotNull() & F.col("salesId").isNotNull())
             .select("productId", "salesId").distinct()
             .join(promotions.select(F.col("id").alias("salesId")), "salesId", "left_semi"))
    products = (cat.product.select(F.col("id").alias("productId"), "price")
                .join(links.select("productId").distinct(), "productId", "left_semi"))
    active = (promotions
              .where(F.col("discount").isNotNull() & F.col("timeStart").isNotNull()
                     & F.col("timeEnd").isNotNull())
              .select(F.col("id").alias("salesId"), "discount",
                      F.greatest("timeStart", rs).alias("_s"),
                      F.least(F.col("timeEnd") + F.expr("INTERVAL '0.000001' SECOND"), re_)
                      .alias("_e"))
              .where(F.col("_s") < F.col("_e")))
    spans = (links.join(dimension(active), "salesId", "inner")
             .select("productId", "_s", "_e", "discount"))
    points = (products.select("productId", F.explode(F.array(rs, re_)).alias("_t"))
              .unionByName(spans.select("productId", F.explode(F.array("_s", "_e")).alias("_t")))
              .distinct())
    by_product = Window.partitionBy("productId").orderBy("_t")
    segments = (points.withColumn("_next", F.lead("_t").over(by_product))
                .where(F.col("_next").isNotNull() & (F.col("_t") < F.col("_next"))))
    covered = segments.join(
        spans.withColumnRenamed("productId", "_p"),
        (segments["productId"] == F.col("_p")) & (F.col("_s") <= segments["_t"])
        & (F.col("_e") > segments["_t"]), "left")
    best = covered.groupBy("productId", "_t", "_next").agg(F.max("discount").alias("discount"))
    changed = F.coalesce(~F.lag("discount").over(by_product).eqNullSafe(F.col("discount")),
                         F.lit(True))
    islands = (best.withColumn("_new", changed.cast("int"))
               .withColumn("_island", F.sum("_new").over(
                   by_product.rowsBetween(Window.unboundedPreceding, 0))))
    merged = islands.groupBy("productId", "_island").agg(
        F.min("_t").alias("valid_from"), F.max("_next").alias("valid_to"),
        F.first("discount").alias("discount"))
    return (merged.join(products, "productId", "inner")
            .select("productId", "valid_from", "valid_to",
                    F.col("discount").cast("int").alias("discount"),
                    sale_price_or_null(F.col("discount"), F.col("price")).alias("salePrice")))
