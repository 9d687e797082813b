"""Navigation feeds: category tree lookups, promotion and collection headers,
banners and the menu.

These read only the dimension tables (categories, promotions, collections),
which keep a fixed size as the catalogue grows, so each feed is a handful of
small scans and broadcast joins. Single-id lookups of the shop become all-ids
relations keyed by the requested id; a single id is a filter on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.pricing import is_running
from vitrine.functions.scope import scope_ids, with_scopes
from vitrine.sources.catalog import Catalog

CHILD_TYPE = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType())]))


def running_visible_promotions(cat: Catalog, as_of) -> DataFrame:
    return cat.salespromotion.where((F.col("visible") == 1) & is_running(as_of))


def promotion_header(cat: Catalog, as_of) -> DataFrame:
    """Header of every promotion that is visible and running at ``as_of``."""
    return running_visible_promotions(cat, as_of).select("id", "name", "mobileBanner", "pcBanner")


def active_promotions(cat: Catalog, as_of) -> DataFrame:
    """Ids and names of visible, running promotions, for the menu."""
    return running_visible_promotions(cat, as_of).select("id", "name")


def visible_collections(cat: Catalog) -> DataFrame:
    return cat.collections.where(F.col("visible") == 1).select("id", "name")


def parent_categories(cat: Catalog) -> DataFrame:
    """Visible categories that are the parent of at least one category row."""
    parents = cat.category.where(F.col("parentsId").isNotNull()).select(
        F.col("parentsId").alias("id"))
    return (cat.category.where(F.col("visible") == 1).join(parents, "id", "left_semi")
            .select("id", "name", "text", "img", F.lit("category").alias("type")))


def category_detail(cat: Catalog) -> DataFrame:
    """Name and blurb of every category, hidden ones included."""
    return cat.category.select("id", "name", "text")


def category_children(cat: Catalog) -> DataFrame:
    """For node 0 and every category: its children, or else its siblings.

    A node without children lists the children of its parent (itself
    included); when the node is unknown or its parent is NULL, the children
    of 0.
    """
    nodes = scope_ids(cat.category).withColumnRenamed("scope_id", "node_id")
    has_children = (cat.category.where(F.col("parentsId").isNotNull())
                    .select(F.col("parentsId").alias("node_id")).distinct()
                    .withColumn("_has", F.lit(True)))
    own_parent = cat.category.select(F.col("id").alias("node_id"),
                                     F.col("parentsId").alias("_parent"))
    listed_under = (nodes.join(has_children, "node_id", "left")
                    .join(own_parent, "node_id", "left")
                    .select("node_id",
                            F.when(F.col("_has"), F.col("node_id"))
                            .otherwise(F.coalesce("_parent", F.lit(0))).alias("_under")))
    rows = cat.category.select(F.col("parentsId").alias("_under"), "id", "name")
    return (listed_under.join(rows, "_under", "inner")
            .select("node_id", "id", "name", F.lit("category").alias("type")))


def category_product_counts(cat: Catalog) -> DataFrame:
    """Products placed in each scope (the category and its direct children)."""
    per_category = (cat.product.where(F.col("categoryId").isNotNull())
                    .groupBy("categoryId").agg(F.count(F.lit(1)).alias("_n")))
    per_scope = (with_scopes(per_category, cat.category)
                 .groupBy("scope_id").agg(F.sum("_n").alias("_n")))
    return (scope_ids(cat.category).join(per_scope, "scope_id", "left")
            .select("scope_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("total")))


def promotion_banners(cat: Catalog, as_of) -> DataFrame:
    return (running_visible_promotions(cat, as_of)
            .select("id", "name", "mobileBanner", "pcBanner", F.lit("sale").alias("type")))


def collection_banners(cat: Catalog) -> DataFrame:
    return (cat.collections.where(F.col("visible") == 1)
            .select("id", "name", "mobileBanner", "pcBanner", F.lit("collection").alias("type")))


def _numbered_sections(rows: DataFrame) -> DataFrame:
    # The feed is bounded by the dimension tables, so one ordered window is cheap.
    w = Window.orderBy("section", "id")
    return rows.withColumn("position", F.row_number().over(w))


def banners(cat: Catalog, as_of) -> DataFrame:
    """Running promotion banners, then collection banners, each ascending by id."""
    rows = (promotion_banners(cat, as_of).withColumn("section", F.lit(1))
            .unionByName(collection_banners(cat).withColumn("section", F.lit(2))))
    return _numbered_sections(rows).select("position", "id", "name", "mobileBanner",
                                           "pcBanner", "type")


def menu(cat: Catalog, as_of) -> DataFrame:
    """Running promotions, parent categories with their children, visible collections."""
    children = (category_children(cat)
                .groupBy(F.col("node_id").alias("id"))
                .agg(F.sort_array(F.collect_list(F.struct("id", "name", "type")))
                     .alias("children")))
    sales = active_promotions(cat, as_of).select(
        F.lit(1).alias("section"), "id", "name", F.lit("sale").alias("type"),
        F.lit(None).cast(CHILD_TYPE).alias("children"))
    parents = (parent_categories(cat).join(children, "id", "left")
               .select(F.lit(2).alias("section"), "id", "name", "type",
                       F.coalesce("children", F.array().cast(CHILD_TYPE)).alias("children")))
    collections = visible_collections(cat).select(
        F.lit(3).alias("section"), "id", "name", F.lit("collection").alias("type"),
        F.lit(None).cast(CHILD_TYPE).alias("children"))
    rows = sales.unionByName(parents).unionByName(collections)
    return _numbered_sections(rows).select("position", "section", "id", "name", "type",
                                           "children")


def menu_document(cat: Catalog, as_of) -> DataFrame:
    """The whole menu as one row holding one array, for a single JSON document."""
    m = menu(cat, as_of)
    items = F.sort_array(F.collect_list(F.struct("position", "section", "id", "name", "type",
                                                 "children")))
    return m.agg(items.alias("menu"))


def publish_menu(cat: Catalog, as_of, path: str) -> DataFrame:
    """Write the menu to ``path`` as one JSON document; return its rows as stored."""
    from vitrine.operators.documents import read_documents, write_documents
    doc = menu_document(cat, as_of)
    write_documents(doc.coalesce(1), path)
    stored = read_documents(cat.spark, path, doc.schema)
    return stored.select(F.explode("menu").alias("m")).select("m.*")
