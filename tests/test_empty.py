"""Every operator runs on an empty catalogue and on empty inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.operators import (cards, documents, facets, hierarchy, history, listings,
                               navigation, quality, sales, timeline)
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import SCHEMAS

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module")
def empty(spark):
    return Catalog(**{name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})


CALLS = {
    "product_cards": lambda c: cards.product_cards(c, AS_OF),
    "product_cards_corrected": lambda c: cards.product_cards_corrected(c, AS_OF),
    "new_products": lambda c: listings.new_products(c, AS_OF),
    "category_listings": lambda c: listings.category_listings(c, AS_OF),
    "search_products": lambda c: listings.search_products(c, AS_OF, "a"),
    "collection_products": lambda c: listings.collection_products(c, AS_OF),
    "collection_page": lambda c: listings.collection_page(c, AS_OF),
    "promotion_products": lambda c: listings.promotion_products(c, AS_OF),
    "promotion_page": lambda c: listings.promotion_page(c, AS_OF),
    "category_pages": lambda c: listings.category_pages(c, AS_OF),
    "top_sellers": lambda c: sales.top_sellers(c, AS_OF),
    "weekly_best": lambda c: sales.weekly_best(c, AS_OF),
    "weekly_best_corrected": lambda c: sales.weekly_best_corrected(c, AS_OF),
    "product_details": lambda c: documents.product_details(c, AS_OF),
    "menu": lambda c: navigation.menu(c, AS_OF),
    "banners": lambda c: navigation.banners(c, AS_OF),
    "category_children": navigation.category_children,
    "category_product_counts": navigation.category_product_counts,
    "size_facet": facets.size_facet,
    "variant_stock": facets.variant_stock,
    "category_size_facet": facets.category_size_facet,
    "price_quantiles_approx": facets.price_quantiles_approx,
    "product_size_matrix": facets.product_size_matrix,
    "category_breadcrumbs": hierarchy.category_breadcrumbs,
    "category_subtree_product_counts": hierarchy.category_subtree_product_counts,
    "daily_units_by_product": history.daily_units_by_product,
    "weekly_best_history": lambda c: history.weekly_best_history(
        c, dt.date(2026, 1, 1), dt.date(2026, 1, 9)),
    "category_weekly_units": history.category_weekly_units,
    "promotion_units": history.promotion_units,
    "distinct_products_sold_approx": history.distinct_products_sold_approx,
    "stockout_report": quality.stockout_report,
    "referential_integrity_report": quality.referential_integrity_report,
    "duplicate_rows_report": quality.duplicate_rows_report,
    "promotion_conflicts": lambda c: quality.promotion_conflicts(c, AS_OF),
    "sale_price_timeline": lambda c: timeline.sale_price_timeline(
        c, "2026-01-01 00:00:00", "2026-02-01 00:00:00"),
}

# Single-row or fixed-row reports; everything else is empty.
NON_EMPTY = {"category_product_counts": 1, "category_children": 0, "max_price": 1,
             "referential_integrity_report": 12, "duplicate_rows_report": 12,
             "category_pages": 1}


@pytest.mark.parametrize("name", sorted(CALLS))
def test_operator_on_empty_catalogue(empty, name):
    rows = CALLS[name](empty).collect()
    assert len(rows) == NON_EMPTY.get(name, 0), rows[:3]


def test_filter_page_on_empty_catalogue(empty):
    row = listings.filter_products(empty, AS_OF, 0).first()
    assert row["total"] == 0 and row["products"] == []


def test_filter_requests_without_requests(empty, spark):
    requests = spark.createDataFrame([], "request_id bigint, cateId bigint, colors array<bigint>, "
                                         "sizes array<int>, sort string, price_min decimal(12,2), "
                                         "price_max decimal(12,2), start int, limit int")
    assert listings.filter_requests_batch(empty, AS_OF, requests).count() == 0


def test_search_batch_without_patterns(empty, spark):
    patterns = spark.createDataFrame([], "pattern string")
    assert listings.search_products_batch(empty, AS_OF, patterns).count() == 0
    assert facets.max_price(empty).first()["maxPrice"] is None
    assert empty.receipt.agg(F.max("timeOrder")).first()[0] is None


def test_jobs_run_on_an_empty_folder(spark, scratch):
    import os
    from vitrine.plans import jobs
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.weekly_best, jobs.weekly_best_history, jobs.sale_price_timeline,
                jobs.filter_products, jobs.menu):
        job(spark, scratch).collect()
