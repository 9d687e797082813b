"""Navigation, facets and detail documents against their reference SQL."""

import json
import os

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import documents, facets, navigation

AS_OF = "2026-07-01 00:00:00"
TS = f"TIMESTAMP '{AS_OF}'"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    con = duck_small if request.param == "sf0.001" else duck_odd
    return load_catalog(spark, data_dir(request.param)), con


TIMED = {
    "promotion_header": navigation.promotion_header,
    "active_promotions": navigation.active_promotions,
    "promotion_banners": navigation.promotion_banners,
    "banners": navigation.banners,
    "menu": navigation.menu,
    "product_details": documents.product_details,
}

UNTIMED = {
    "visible_collections": navigation.visible_collections,
    "parent_categories": navigation.parent_categories,
    "category_detail": navigation.category_detail,
    "category_children": navigation.category_children,
    "category_product_counts": navigation.category_product_counts,
    "collection_banners": navigation.collection_banners,
    "size_facet": facets.size_facet,
    "color_facet": facets.color_facet,
    "max_price": facets.max_price,
    "variant_stock": facets.variant_stock,
    "category_price_range": facets.category_price_range,
    "category_size_facet": facets.category_size_facet,
    "category_color_facet": facets.category_color_facet,
}


@pytest.mark.parametrize("name", sorted(TIMED))
@pytest.mark.parametrize("as_of", [AS_OF, "2026-01-10 05:51:47", "2026-11-20 04:00:00"])
def test_timed(setup, name, as_of):
    cat, con = setup
    assert_matches_sql(TIMED[name](cat, as_of), con, name, as_of=f"TIMESTAMP '{as_of}'")


@pytest.mark.parametrize("name", sorted(UNTIMED))
def test_untimed(setup, name):
    cat, con = setup
    assert_matches_sql(UNTIMED[name](cat), con, name, as_of=TS)


def test_price_quantiles_within_error(setup):
    cat, con = setup
    got = facets.price_quantiles_approx(cat).collect()
    prices = {}
    rows = con.execute(
        "SELECT m.scope_id, p.price FROM (" +
        __import__("vitrine.operators", fromlist=["x"]).reference_sql(
            "category_scope_members", as_of=TS) +
        ") m JOIN product p ON p.categoryId = m.category_id WHERE p.price IS NOT NULL").fetchall()
    for scope, price in rows:
        prices.setdefault(scope, []).append(price)
    assert {(r["scope_id"]) for r in got} == set(prices)
    assert len(got) == 3 * len(prices)
    for r in got:
        values = prices[r["scope_id"]]
        n = len(values)
        assert r["price"] in values
        below = sum(v < r["price"] for v in values)
        at_or_below = sum(v <= r["price"] for v in values)
        assert below <= (r["q"] + 0.01) * n
        assert at_or_below >= (r["q"] - 0.01) * n


def test_documents_keep_nulls(setup, scratch):
    cat, _ = setup
    out = os.path.join(scratch, "details")
    docs = documents.product_details(cat, AS_OF)
    documents.write_documents(docs, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name)) as fh:
                lines.extend(json.loads(line) for line in fh if line.strip())
    assert len(lines) == docs.count()
    assert all(set(d) == set(docs.columns) for d in lines)


def test_product_size_matrix(setup):
    cat, con = setup
    assert_matches_sql(facets.product_size_matrix(cat), con, "product_size_matrix")


@pytest.mark.parametrize("start,sort", [(0, "asc"), (8, "desc")])
def test_category_pages(setup, start, sort):
    from vitrine.operators import listings
    cat, con = setup
    assert_matches_sql(listings.category_pages(cat, AS_OF, start, sort), con, "category_pages",
                       as_of=TS, start=start, sort=f"'{sort}'")


def test_storefront_snapshot_publishes_every_feed(setup, scratch):
    from vitrine.plans import snapshot
    cat, _ = setup
    listed = {r["feed"]: r for r in snapshot.publish_storefront(cat, AS_OF, scratch).collect()}
    feeds = snapshot.storefront_feeds(cat, AS_OF)
    assert set(listed) == set(feeds)
    assert listed["menu"]["documents"] == 1
    for feed, frame in feeds.items():
        assert listed[feed]["documents"] == frame.count(), feed
    with open(os.path.join(scratch, "menu", next(
            f for f in os.listdir(os.path.join(scratch, "menu")) if f.endswith(".json")))) as fh:
        doc = json.loads(fh.readline())
    menu = navigation.menu(cat, AS_OF).orderBy("position").collect()
    assert [(m["type"], m["id"]) for m in doc["menu"]] == [(m["type"], m["id"]) for m in menu]
    assert all("children" in m for m in doc["menu"])


def test_published_documents_round_trip(setup, scratch):
    cat, _ = setup
    stored = documents.publish_product_details(cat, AS_OF, os.path.join(scratch, "d"))
    assert sorted(map(str, stored.collect())) == sorted(
        map(str, documents.product_details(cat, AS_OF).collect()))
    menu = navigation.publish_menu(cat, AS_OF, os.path.join(scratch, "m"))
    files = [f for f in os.listdir(os.path.join(scratch, "m")) if f.endswith(".json")]
    with open(os.path.join(scratch, "m", files[0])) as fh:
        assert len([line for line in fh if line.strip()]) == 1
    assert sorted(map(str, menu.collect())) == sorted(
        map(str, navigation.menu(cat, AS_OF).collect()))
