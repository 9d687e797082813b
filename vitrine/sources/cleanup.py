"""A clean copy of the catalogue: no dangling references, repeated links or doubled colours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dims import dimension
from vitrine.sources.catalog import Catalog, read_table, table_path

#: The tables that are cleaned; the order tables stay out.
CLEANED = ("category", "color", "salespromotion", "collections", "product", "variation", "size_stock",
           "variant_image", "productsales", "productcollection")


def _merged_colors(color: DataFrame) -> DataFrame:
    """``(id, kept)``: each colour and the lowest id of its name; a NULL name stands for itself."""
    name = F.struct(F.lower(F.trim("name")), F.when(F.col("name").isNull(), F.col("id")))
    return color.select("id", F.min("id").over(Window.partitionBy(name)).alias("kept"))


def _with_reference(rows: DataFrame, column: str, known: DataFrame, keep: Column | None = None) -> DataFrame:
    """``rows`` with ``column`` replaced by what the small frame ``known`` (``id``, ``kept``) has for it,
    else NULL; values for which ``keep`` holds stay."""
    found = rows.join(dimension(known.toDF("_id", "_kept")), F.col(column) == F.col("_id"), "left")
    value = F.col("_kept") if keep is None else F.when(keep, F.col(column)).otherwise(F.col("_kept"))
    return found.withColumn(column, value).select(*rows.columns)


def _linked(rows: DataFrame, **ends: DataFrame) -> DataFrame:
    """Rows whose every named column holds an id of its frame."""
    for column, table in ends.items():
        rows = rows.join(table.select(F.col("id").alias(column)), column, "left_semi").select(*rows.columns)
    return rows


def clean_tables(cat: Catalog) -> dict[str, DataFrame]:
    """The cleaned catalogue tables by name.

    Colours whose names differ only in case and outer spaces become the one with the
    lowest id, and variations follow. Variations without a product go, as do stock and
    images without a remaining variation, links that lack an end, and repeats of links.
    A category, parent or colour that does not exist becomes NULL. Cleaning a clean
    copy changes nothing.
    """
    merged = _merged_colors(cat.color)
    categories = cat.category.select("id", F.col("id").alias("kept"))
    variation = _linked(cat.variation, productId=cat.product)
    return {
        "category": _with_reference(cat.category, "parentsId", categories, keep=F.col("parentsId") == 0),
        "color": cat.color.join(dimension(merged.where("id = kept").select("id")), "id", "left_semi").select(*cat.color.columns),
        "salespromotion": cat.salespromotion,
        "collections": cat.collections,
        "product": _with_reference(cat.product, "categoryId", categories),
        "variation": _with_reference(variation, "colorId", merged),
        "size_stock": _linked(cat.size_stock, variantId=variation),
        "variant_image": _linked(cat.variant_image, variantId=variation),
        "productsales": _linked(cat.productsales.distinct(), productId=cat.product, salesId=dimension(cat.salespromotion)),
        "productcollection": _linked(cat.productcollection.distinct(), productId=cat.product,
                                     collectionId=dimension(cat.collections)),
    }


#: The column of each table whose values cleaning can change.
_REFERENCES = {"category": "parentsId", "product": "categoryId", "variation": "colorId"}


def write_clean_catalogue(cat: Catalog, out_dir: str) -> DataFrame:
    """Write the cleaned tables to ``out_dir``, which must not hold any yet, and report per table
    the rows read, removed, kept and changed. The tables of ``cat`` stay as they are."""
    reports = []
    for name, rows in clean_tables(cat).items():
        rows.write.parquet(table_path(out_dir, name))
        count = lambda df, column: df.agg(F.count(F.lit(1)).alias(column))
        changed = cat.spark.range(1).select(F.lit(0).alias("rows_changed"))
        if name in _REFERENCES:
            column = _REFERENCES[name]
            before = cat.table(name).select("id", F.col(column).alias("_before"))
            after = read_table(cat.spark, out_dir, name).select("id", column)
            changed = count(after.join(before, "id").where(~F.col(column).eqNullSafe(F.col("_before"))), "rows_changed")
        reports.append(count(cat.table(name), "rows_read").crossJoin(count(read_table(cat.spark, out_dir, name), "rows_kept"))
                       .crossJoin(changed).select(
                           F.lit(name).alias("table_name"), "rows_read", (F.col("rows_read") - F.col("rows_kept")).alias("rows_removed"),
                           "rows_kept", F.col("rows_changed").cast("bigint").alias("rows_changed")))
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return report
