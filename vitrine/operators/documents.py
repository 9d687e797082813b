"""Nested product documents for the detail page.

Sizes and images hang off variants independently, so each is collected per
variant on its own before the two meet; joining them first would multiply
one list by the other. Variants are then collected per product. Each list is
a sorted ``collect_list`` of structs whose first field is the sort key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dims import dimension
from vitrine.functions.pricing import sale_price
from vitrine.operators.cards import best_offers
from vitrine.sources.catalog import Catalog

SIZE_LIST = T.ArrayType(T.StructType([T.StructField("size", T.IntegerType()),
                                      T.StructField("quantity", T.LongType())]))
IMAGE_LIST = T.ArrayType(T.StructType([T.StructField("id", T.LongType()),
                                       T.StructField("url", T.StringType())]))


def variant_documents(cat: Catalog) -> DataFrame:
    """Per product: its coloured, stocked variants in id order with sizes and images."""
    sizes = (cat.size_stock.where(F.col("variantId").isNotNull())
             .groupBy(F.col("variantId").alias("vid"))
             .agg(F.sum("quantity").alias("qty"),
                  F.sort_array(F.collect_list(F.struct("size", "quantity"))).alias("sizes")))
    images = (cat.variant_image.where(F.col("variantId").isNotNull())
              .groupBy(F.col("variantId").alias("vid"))
              .agg(F.sort_array(F.collect_list(F.struct("id", "url"))).alias("images")))
    colors = cat.color.select(F.col("id").alias("colorId"), F.col("name").alias("color_name"))
    variants = (cat.variation.where(F.col("productId").isNotNull())
                .select(F.col("id").alias("vid"), "productId", "colorId", "thumbnail")
                .join(dimension(colors), "colorId", "inner")
                .join(sizes, "vid", "inner")
                .join(images, "vid", "left"))
    item = F.struct(F.col("vid").alias("id"), "thumbnail", F.col("color_name").alias("name"),
                    F.col("qty").cast("bigint").alias("qty"), "sizes",
                    F.coalesce("images", F.array().cast(IMAGE_LIST)).alias("images"))
    return (variants.groupBy(F.col("productId").alias("id"))
            .agg(F.sort_array(F.collect_list(item)).alias("variants")))


def product_details(cat: Catalog, as_of) -> DataFrame:
    """One nested document per product row.

    The header is NULL (except ``id``) when the product has no variant row;
    ``discount`` is the best running discount (0 without one) and
    ``salePrice`` is 0 without a running promotion.
    """
    has_variant = (cat.variation.where(F.col("productId").isNotNull())
                   .select(F.col("productId").alias("id")).distinct()
                   .withColumn("_has", F.lit(True)))
    docs = (cat.product.join(has_variant, "id", "left")
            .join(best_offers(cat, as_of), "id", "left")
            .join(variant_documents(cat), "id", "left"))
    has = F.coalesce(F.col("_has"), F.lit(False))

    def header(c):
        return F.when(has, c)

    empty = F.array().cast(T.ArrayType(docs.schema["variants"].dataType.elementType))
    return docs.select(
        "id", header(F.col("name")).alias("name"), header(F.col("img")).alias("img_url"),
        header(F.col("price")).alias("price"),
        header(F.coalesce("d", F.lit(0))).cast("int").alias("discount"),
        header(sale_price(F.col("d"), F.col("price"))).alias("salePrice"),
        header(F.col("description")).alias("description"),
        header(F.col("categoryId")).alias("categoryId"),
        F.coalesce("variants", empty).alias("variants"))


def write_documents(df: DataFrame, path: str) -> None:
    """Write one JSON document per row to ``path``, keeping NULL fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_documents(spark, path: str, schema) -> DataFrame:
    """Documents written by :func:`write_documents`, read back with their schema."""
    return spark.read.schema(schema).json(path)


def publish_product_details(cat: Catalog, as_of, path: str) -> DataFrame:
    """Write one detail document per product to ``path``; return them as stored."""
    docs = product_details(cat, as_of)
    write_documents(docs, path)
    return read_documents(cat.spark, path, docs.schema)
