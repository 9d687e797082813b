"""One ready-to-run job per operator: ``job(spark, path, **parameters)``.

``path`` is a folder holding the twelve tables as ``<table>.parquet``. When
``as_of`` is not given, the jobs use the time of the latest order in the
folder, so a replayed or archived history is seen as the shop saw it at the
end of that history. Other parameters default to the shop's own defaults
(page of 8 from the start, 10 newest products, top 8 sellers).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import (cards, demand, documents, facets, hierarchy, history, listings,
                               navigation, quality, revenue, sales, similar, spelling,
                               timeline)
from vitrine.sources.catalog import Catalog, load_catalog, read_table

# Search text of the search jobs when none is given.
DEFAULT_SEARCH = "boot"


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def clock(cat: Catalog, as_of=None):
    """``as_of`` itself, or the latest order time of the catalogue (the
    current wall-clock time when no order has a time)."""
    if as_of is not None:
        return as_of
    latest = cat.latest_order_time()
    return latest if latest is not None else _now()


def order_days(cat: Catalog) -> tuple[dt.date, dt.date]:
    """First order day and the midnight after the last order day."""
    row = cat.receipt.agg(F.min("timeOrder").alias("lo"), F.max("timeOrder").alias("hi")).first()
    if row["lo"] is None:
        today = _now().date()
        return today, today
    return row["lo"].date(), row["hi"].date() + dt.timedelta(days=1)


def promotion_span(cat: Catalog) -> tuple[dt.datetime, dt.datetime]:
    """From the earliest promotion start to just after the latest promotion end."""
    row = cat.salespromotion.agg(F.min("timeStart").alias("lo"),
                                 F.max("timeEnd").alias("hi")).first()
    if row["lo"] is None or row["hi"] is None:
        now = _now()
        return now, now
    return row["lo"], row["hi"] + dt.timedelta(microseconds=1)


def product_cards(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return cards.product_cards(cat, clock(cat, as_of))


def product_cards_corrected(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return cards.product_cards_corrected(cat, clock(cat, as_of))


def top_sellers(spark: SparkSession, path: str, as_of=None, n: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return sales.top_sellers(cat, clock(cat, as_of), n)


def top_sellers_corrected(spark: SparkSession, path: str, as_of=None, n: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return sales.top_sellers_corrected(cat, clock(cat, as_of), n)


def top_sellers_approx(spark: SparkSession, path: str, as_of=None, n: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return history.top_sellers_approx(cat, clock(cat, as_of), n)


def weekly_best(spark: SparkSession, path: str, as_of=None, n: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return sales.weekly_best(cat, clock(cat, as_of), n)


def weekly_best_corrected(spark: SparkSession, path: str, as_of=None, n: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return sales.weekly_best_corrected(cat, clock(cat, as_of), n)


def filter_products(spark: SparkSession, path: str, as_of=None, cateId: int = 0,
                    colors=(), sizes=(), sort: str = "asc", price_min=None, price_max=None,
                    start: int = 0, limit: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.filter_products(cat, clock(cat, as_of), cateId, colors, sizes, sort,
                                    price_min, price_max, start, limit)


def filter_products_corrected(spark: SparkSession, path: str, as_of=None, cateId: int = 0,
                              colors=(), sizes=(), sort: str = "asc", price_min=None,
                              price_max=None, start: int = 0, limit: int = 8) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.filter_products_corrected(cat, clock(cat, as_of), cateId, colors, sizes,
                                              sort, price_min, price_max, start, limit)


def new_products(spark: SparkSession, path: str, as_of=None, n: int = 10) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.new_products(cat, clock(cat, as_of), n)


def new_products_corrected(spark: SparkSession, path: str, as_of=None, n: int = 10) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.new_products_corrected(cat, clock(cat, as_of), n)


def category_listings(spark: SparkSession, path: str, as_of=None, sort: str = "asc") -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.category_listings(cat, clock(cat, as_of), sort)


def search_products(spark: SparkSession, path: str, as_of=None, pattern: str = DEFAULT_SEARCH,
                    n: int = 10) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.search_products(cat, clock(cat, as_of), pattern, n)


def search_products_corrected(spark: SparkSession, path: str, as_of=None,
                              pattern: str = DEFAULT_SEARCH, n: int = 10) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.search_products_corrected(cat, clock(cat, as_of), pattern, n)


def collection_products(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.collection_products(cat, clock(cat, as_of))


def collection_products_corrected(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.collection_products_corrected(cat, clock(cat, as_of))


def collection_page(spark: SparkSession, path: str, as_of=None, start: int = 0) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.collection_page(cat, clock(cat, as_of), start)


def promotion_products(spark: SparkSession, path: str, as_of=None, size: int | None = None,
                       cateId: int | None = None) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.promotion_products(cat, clock(cat, as_of), size, cateId)


def promotion_page(spark: SparkSession, path: str, as_of=None, size: int | None = None,
                   cateId: int | None = None, start: int | None = 0) -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.promotion_page(cat, clock(cat, as_of), size, cateId, start)


def product_details(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return documents.product_details(cat, clock(cat, as_of))


def promotion_header(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return navigation.promotion_header(cat, clock(cat, as_of))


def active_promotions(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return navigation.active_promotions(cat, clock(cat, as_of))


def visible_collections(spark: SparkSession, path: str) -> DataFrame:
    return navigation.visible_collections(load_catalog(spark, path))


def parent_categories(spark: SparkSession, path: str) -> DataFrame:
    return navigation.parent_categories(load_catalog(spark, path))


def category_detail(spark: SparkSession, path: str) -> DataFrame:
    return navigation.category_detail(load_catalog(spark, path))


def category_children(spark: SparkSession, path: str) -> DataFrame:
    return navigation.category_children(load_catalog(spark, path))


def category_product_counts(spark: SparkSession, path: str) -> DataFrame:
    return navigation.category_product_counts(load_catalog(spark, path))


def menu(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return navigation.menu(cat, clock(cat, as_of))


def promotion_banners(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return navigation.promotion_banners(cat, clock(cat, as_of))


def collection_banners(spark: SparkSession, path: str) -> DataFrame:
    return navigation.collection_banners(load_catalog(spark, path))


def banners(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return navigation.banners(cat, clock(cat, as_of))


def size_facet(spark: SparkSession, path: str) -> DataFrame:
    return facets.size_facet(load_catalog(spark, path))


def color_facet(spark: SparkSession, path: str) -> DataFrame:
    return facets.color_facet(load_catalog(spark, path))


def max_price(spark: SparkSession, path: str) -> DataFrame:
    return facets.max_price(load_catalog(spark, path))


def variant_stock(spark: SparkSession, path: str) -> DataFrame:
    return facets.variant_stock(load_catalog(spark, path))


def category_price_range(spark: SparkSession, path: str) -> DataFrame:
    return facets.category_price_range(load_catalog(spark, path))


def category_size_facet(spark: SparkSession, path: str) -> DataFrame:
    return facets.category_size_facet(load_catalog(spark, path))


def category_color_facet(spark: SparkSession, path: str) -> DataFrame:
    return facets.category_color_facet(load_catalog(spark, path))


def price_quantiles_approx(spark: SparkSession, path: str) -> DataFrame:
    return facets.price_quantiles_approx(load_catalog(spark, path))


def category_breadcrumbs(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.category_breadcrumbs(load_catalog(spark, path))


def category_subtree_product_counts(spark: SparkSession, path: str) -> DataFrame:
    return hierarchy.category_subtree_product_counts(load_catalog(spark, path))


def daily_units_by_product(spark: SparkSession, path: str) -> DataFrame:
    return history.daily_units_by_product(load_catalog(spark, path))


def weekly_best_history(spark: SparkSession, path: str, first_day: dt.date | None = None,
                        last_day: dt.date | None = None, n: int = 8) -> DataFrame:
    """Rankings for every midnight of the history when no range is given."""
    cat = load_catalog(spark, path)
    if first_day is None or last_day is None:
        lo, hi = order_days(cat)
        first_day, last_day = first_day or lo, last_day or hi
    return history.weekly_best_history(cat, first_day, last_day, n)


def category_weekly_units(spark: SparkSession, path: str) -> DataFrame:
    return history.category_weekly_units(load_catalog(spark, path))


def promotion_units(spark: SparkSession, path: str) -> DataFrame:
    return history.promotion_units(load_catalog(spark, path))


def distinct_products_sold_approx(spark: SparkSession, path: str) -> DataFrame:
    return history.distinct_products_sold_approx(load_catalog(spark, path))


def stockout_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.stockout_report(load_catalog(spark, path))


def referential_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.referential_integrity_report(load_catalog(spark, path))


def duplicate_rows_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_rows_report(load_catalog(spark, path))


def promotion_conflicts(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    cat = load_catalog(spark, path)
    return quality.promotion_conflicts(cat, clock(cat, as_of))


def sale_price_timeline(spark: SparkSession, path: str, range_start=None,
                        range_end=None) -> DataFrame:
    """Timelines over the whole span of the promotions when no range is given."""
    cat = load_catalog(spark, path)
    if range_start is None or range_end is None:
        lo, hi = promotion_span(cat)
        range_start, range_end = range_start or lo, range_end or hi
    return timeline.sale_price_timeline(cat, range_start, range_end)


def category_pages(spark: SparkSession, path: str, as_of=None, start: int = 0,
                   sort: str = "asc") -> DataFrame:
    cat = load_catalog(spark, path)
    return listings.category_pages(cat, clock(cat, as_of), start, sort)


def product_size_matrix(spark: SparkSession, path: str) -> DataFrame:
    return facets.product_size_matrix(load_catalog(spark, path))


def promotion_overlap_calendar(spark: SparkSession, path: str, first_day: dt.date | None = None,
                               last_day: dt.date | None = None) -> DataFrame:
    """Every day from the first promotion start to the last promotion end by default."""
    cat = load_catalog(spark, path)
    if first_day is None or last_day is None:
        lo, hi = promotion_span(cat)
        first_day = first_day or lo.date()
        last_day = last_day or (hi - dt.timedelta(microseconds=1)).date()
    return quality.promotion_overlap_calendar(cat, first_day, last_day)


def low_stock_sizes(spark: SparkSession, path: str, max_units: int = 3) -> DataFrame:
    return facets.low_stock_sizes(load_catalog(spark, path), max_units)


def search_demand(spark: SparkSession, path: str) -> DataFrame:
    return demand.search_demand(load_catalog(spark, path), read_table(spark, path, "search_log"))


def search_suggestions(spark: SparkSession, path: str, n: int = 8) -> DataFrame:
    return demand.search_suggestions(load_catalog(spark, path), read_table(spark, path, "search_log"), n)


def search_corrections(spark: SparkSession, path: str) -> DataFrame:
    return spelling.search_corrections(load_catalog(spark, path), read_table(spark, path, "search_log"))


def similar_products(spark: SparkSession, path: str, n: int = 8) -> DataFrame:
    return similar.similar_products(load_catalog(spark, path).product, n)


def revenue_report(spark: SparkSession, path: str) -> DataFrame:
    return revenue.revenue_report(load_catalog(spark, path))


def bought_together(spark: SparkSession, path: str, n: int = 8) -> DataFrame:
    return demand.bought_together(load_catalog(spark, path), n)


def restock_plan(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """``as_of`` defaults to the last midnight of the order history."""
    cat = load_catalog(spark, path)
    return demand.restock_plan(cat, as_of or clock(cat).date())


def filter_requests_batch(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Replays the log of the filter page."""
    cat = load_catalog(spark, path)
    return listings.filter_requests_batch(cat, clock(cat, as_of), read_table(spark, path, "filter_log"))
