"""Category scopes.

The shop lists a category together with its direct children, never
grandchildren. A scope is 0 (products placed directly in a root) or any
category id. The membership relation has at most two rows per category, a
dimension table of fixed size, so it is always broadcast: the join of
products on their (heavily skewed) category never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scope_ids(category: DataFrame) -> DataFrame:
    """The scopes a listing can be asked for: 0 and every category id."""
    ids = category.where(F.col("id").isNotNull()).select(F.col("id").alias("scope_id"))
    root = category.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("scope_id"))
    return ids.unionByName(root).distinct()


def node_members(category: DataFrame) -> DataFrame:
    """``(scope_id, categoryId)``: category ``categoryId`` lists under node ``scope_id``.

    A category lists under itself and under its parent, also where the parent
    is no category itself.
    """
    cat = category.where(F.col("id").isNotNull())
    own = cat.select(F.col("id").alias("scope_id"), F.col("id").alias("categoryId"))
    parent = (cat.where(F.col("parentsId").isNotNull())
              .select(F.col("parentsId").alias("scope_id"), F.col("id").alias("categoryId")))
    return own.unionByName(parent).distinct()


def scope_members(category: DataFrame) -> DataFrame:
    """:func:`node_members` of the scopes that all-scopes listings show: 0 and existing ids."""
    return node_members(category).join(scope_ids(category), "scope_id", "left_semi")


def in_scope(products: DataFrame, category: DataFrame, scope_id: int | None,
             category_col: str = "categoryId") -> DataFrame:
    """Rows of ``products`` placed in scope ``scope_id`` (all rows when None)."""
    if scope_id is None:
        return products
    members = (node_members(category).where(F.col("scope_id") == F.lit(scope_id))
               .select(F.col("categoryId").alias("_scope_cat")))
    return products.join(F.broadcast(members),
                         products[category_col] == members["_scope_cat"], "left_semi")


def with_scopes(products: DataFrame, category: DataFrame,
                category_col: str = "categoryId") -> DataFrame:
    """Each row of ``products`` once per scope it lists in, as ``scope_id``."""
    members = scope_members(category).withColumnRenamed("categoryId", "_scope_cat")
    return (products.join(F.broadcast(members),
                          products[category_col] == members["_scope_cat"], "inner")
            .drop("_scope_cat"))
