"""Publish every storefront feed for one instant as JSON documents.

Each feed is one folder of JSON lines under the output folder, NULL fields
kept: the menu (one document), banners, category pages (header, first page
of the price-sorted listing and its total per scope), collection and
promotion pages, newest products and weekly best sellers per scope, product
details and the facets. Every feed is an independent Spark job over the
same catalogue and instant; the returned frame lists the feeds with their
document counts.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import documents, facets, listings, navigation, sales
from vitrine.operators.cards import link_offers, product_stock
from vitrine.sources.catalog import Catalog


def storefront_feeds(cat: Catalog, as_of, n_new: int = 10, n_best: int = 8) -> dict[str, DataFrame]:
    return {
        "menu": navigation.menu_document(cat, as_of),
        "banners": navigation.banners(cat, as_of),
        "category_pages": listings.category_pages(cat, as_of),
        "collection_pages": listings.collection_page(cat, as_of, 0),
        "promotion_pages": listings.promotion_page(cat, as_of, start=0),
        "new_products": listings.cards_per_group(listings.new_products(cat, as_of, n_new)),
        "weekly_best": listings.cards_per_group(sales.weekly_best(cat, as_of, n_best)),
        "product_details": documents.product_details(cat, as_of),
        "size_facet": facets.size_facet(cat),
        "color_facet": facets.color_facet(cat),
        "max_price": facets.max_price(cat),
        "category_price_range": facets.category_price_range(cat),
        "category_size_facet": facets.category_size_facet(cat),
        "category_color_facet": facets.category_color_facet(cat),
    }


def publish_storefront(cat: Catalog, as_of, out_dir: str) -> DataFrame:
    """Write every feed to ``out_dir/<feed>`` and list ``(feed, documents, path)``.

    Per-product stock, promotion offers and the scoped cards are persisted for
    the run: Spark's cache manager substitutes them wherever a feed's plan
    contains the same relation, so the stock tables are aggregated once for
    all feeds.
    """
    spark = cat.spark
    shared = [product_stock(cat).persist(StorageLevel.MEMORY_AND_DISK),
              link_offers(cat, as_of).persist(StorageLevel.MEMORY_AND_DISK),
              listings.scoped_cards(cat, as_of).persist(StorageLevel.MEMORY_AND_DISK)]
    listed = []
    try:
        for feed, frame in storefront_feeds(cat, as_of).items():
            path = os.path.join(out_dir, feed)
            documents.write_documents(frame, path)
            listed.append((feed, path))
    finally:
        for frame in shared:
            frame.unpersist()
    counts = [spark.read.text(path).select(F.lit(feed).alias("feed"), F.lit(path).alias("path"))
              .groupBy("feed", "path").agg(F.count(F.lit(1)).alias("documents"))
              for feed, path in listed]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.select("feed", F.col("documents").cast("bigint"), "path")
