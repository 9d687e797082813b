"""The category tree followed to any depth: breadcrumbs and subtree counts.

The tree is an adjacency list that may hold NULL parents, missing parents and
cycles. Each category walks up one level per round, as a join of the still
walking categories with the category table; a round is a small Spark job,
and the walk ends after as many rounds as the deepest path. The category
table is a dimension, so every round joins a frame of at most its size. Each
round's state is checkpointed, so the plan does not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ranking import materialize_small
from vitrine.sources.catalog import Catalog


def category_breadcrumbs(cat: Catalog) -> DataFrame:
    """Ancestor path of every category, topmost first, and how the walk ended.

    ``ends`` is 'root' (reached 0), 'null_parent', 'missing_parent' or
    'cycle' (reached a node already on the path).
    """
    nodes = cat.category.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_node"), F.col("parentsId").alias("_up"), F.col("name").alias("_nm"))
    state = materialize_small(cat.category.where(F.col("id").isNotNull()).select(
        "id", F.array("id").alias("path"), F.array("name").alias("path_names"),
        F.col("parentsId").alias("_cur")))
    done = []
    while True:
        step = state.join(nodes, state["_cur"] == nodes["_node"], "left")
        ends = (F.when(F.col("_cur").isNull(), F.lit("null_parent"))
                .when(F.col("_cur") == 0, F.lit("root"))
                .when(F.col("_node").isNull(), F.lit("missing_parent"))
                .when(F.array_contains("path", F.col("_cur")), F.lit("cycle")))
        step = materialize_small(step.withColumn("ends", ends))
        done.append(step.where(F.col("ends").isNotNull())
                    .select("id", "path", "path_names", "ends"))
        walking = step.where(F.col("ends").isNull())
        if walking.isEmpty():
            break
        state = materialize_small(walking.select(
            "id", F.concat(F.array("_cur"), F.col("path")).alias("path"),
            F.concat(F.array("_nm"), F.col("path_names")).alias("path_names"),
            F.col("_up").alias("_cur")))
    finished = done[0]
    for part in done[1:]:
        finished = finished.unionByName(part)
    return finished.select("id", (F.size("path") - 1).cast("int").alias("depth"), "path",
                           "path_names", "ends")


def category_subtree_product_counts(cat: Catalog) -> DataFrame:
    """Per category: categories below it at any depth and products placed in its subtree.

    Every category on a node's path has the node in its subtree, so the
    subtree relation is the exploded paths; members of a parent cycle share
    one subtree.
    """
    members = (category_breadcrumbs(cat)
               .select(F.col("id").alias("member"), F.explode("path").alias("id"))
               .distinct())
    per_category = (cat.product.where(F.col("categoryId").isNotNull())
                    .groupBy(F.col("categoryId").alias("member"))
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (members.join(per_category, "member", "left").groupBy("id")
            .agg((F.count(F.lit(1)) - 1).cast("bigint").alias("descendants"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("products")))
