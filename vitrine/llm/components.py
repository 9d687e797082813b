"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every linked node.

    ``links`` has two columns of one type; direction, repeats and loops do not
    matter. Each step ties a node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until every component is a star around its root.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges, seen = stored(edges), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = (joined.select("u", "m").union(joined.where("v != m").select("v", "m"))
                 .toDF("u", "v").distinct())
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return edges.toDF("node", "root").union(roots)
        seen = now
