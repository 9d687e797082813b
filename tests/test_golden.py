"""A hand-sized shop whose expected listings were worked out by hand.

Cards are compared as (id, qty, color, discount, salePrice). The shop is made
up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.operators import cards as card_ops
from vitrine.operators import documents, facets, listings, navigation, sales
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import SCHEMAS

AS_OF = "2024-06-15 12:00:00"
D = dt.datetime


def _rows(spark, name, rows, columns):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def shop(spark):
    t = D
    return Catalog(
        category=_rows(spark, "category", [(1, 0, "Shoes", 1), (2, 1, "Running", 1),
                                           (3, 1, "Boots", 0), (4, 2, "Trail", 1),
                                           (5, 0, "Bags", 1)],
                       ["id", "parentsId", "name", "visible"]),
        product=_rows(spark, "product", [(1, "Road Runner", Decimal(100), 2),
                                         (2, "Winter Boot", Decimal(200), 3),
                                         (3, "Classic Shoe", Decimal(150), 1),
                                         (4, "Trail runner", Decimal(120), 4),
                                         (5, "Tote", Decimal(50), 5),
                                         (6, "Ghost", Decimal(300), 2)],
                      ["id", "name", "price", "categoryId"]),
        color=_rows(spark, "color", [(1, "red"), (2, "blue")], ["id", "name"]),
        variation=_rows(spark, "variation", [(11, 1, 1), (12, 1, 2), (13, 1, 2), (21, 2, 1),
                                             (31, 3, 2), (41, 4, 1), (51, 5, 1)],
                        ["id", "productId", "colorId"]),
        size_stock=_rows(spark, "size_stock", [(11, 40, 3), (11, 41, 2), (12, 40, 5),
                                               (21, 42, 4), (31, 40, 7), (41, 41, 0),
                                               (51, 1, 9)],
                         ["variantId", "size", "quantity"]),
        variant_image=_rows(spark, "variant_image", [(1, 11, "a.jpg"), (2, 11, "b.jpg")],
                            ["id", "variantId", "url"]),
        salespromotion=_rows(spark, "salespromotion", [
            (1, "Summer", 20, 1, t(2024, 6, 1), t(2024, 6, 30)),
            (2, "Spring", 30, 1, t(2024, 3, 1), t(2024, 3, 31)),
            (3, "Autumn", 50, 1, t(2024, 9, 1), t(2024, 9, 30)),
            (4, "Staff", 10, 0, t(2024, 6, 1), t(2024, 6, 15, 12))],
            ["id", "name", "discount", "visible", "timeStart", "timeEnd"]),
        productsales=_rows(spark, "productsales", [(1, 1), (1, 2), (2, 2), (2, 3), (5, 4)],
                           ["productId", "salesId"]),
        collections=_rows(spark, "collections", [(1, "Picks", 1), (2, "Draft", 0)],
                          ["id", "name", "visible"]),
        productcollection=_rows(spark, "productcollection", [(1, 3), (1, 4), (2, 5)],
                                ["collectionId", "productId"]),
        receipt=_rows(spark, "receipt", [(1, t(2024, 6, 8, 12)), (2, t(2024, 6, 8, 11, 59, 59)),
                                         (3, t(2024, 6, 16))], ["id", "timeOrder"]),
        detailreceipt=_rows(spark, "detailreceipt", [(1, 5, 9), (1, 3, 4), (2, 1, 99), (3, 3, 2),
                                                     (3, 2, 1)],
                            ["receiptId", "productId", "quantity"]),
    )


def card(r):
    return (r["id"], r["qty"], r["color"], r["discount"], int(r["salePrice"]))


def ordered(df):
    return [card(r) for r in df.orderBy("position").collect()]


def test_filter_page_weights_sizes(shop):
    page = listings.filter_products(shop, AS_OF, 1, [], [40, 41], "asc", 0, None, 0, 10).first()
    assert [card(c) for c in page["products"]] == [
        (1, 15, 3, 20, 80), (1, 15, 3, 0, 0), (3, 7, 1, 0, 0), (2, 8, 1, 0, 0)]
    assert page["total"] == 4
    fixed = listings.filter_products_corrected(shop, AS_OF, 1, [], [40, 41], "asc", 0, None,
                                               0, 10).first()
    assert [card(c) for c in fixed["products"]] == [(1, 10, 3, 20, 80), (3, 7, 1, 0, 0)]
    assert fixed["total"] == 2


def test_filter_page_colours_and_price(shop):
    page = listings.filter_products(shop, AS_OF, 1, [2], [], "desc", 0, 150, 0, 10).first()
    assert [card(c) for c in page["products"]] == [
        (3, 7, 1, 0, 0), (1, 5, 3, 20, 80), (1, 5, 3, 0, 0)]
    assert page["total"] == 3
    fixed = listings.filter_products_corrected(shop, AS_OF, 1, [2], [], "desc", 0, 150,
                                               0, 10).first()
    assert [card(c) for c in fixed["products"]] == [(3, 7, 1, 0, 0), (1, 5, 3, 20, 80)]


def test_product_details(shop):
    docs = {r["id"]: r for r in documents.product_details(shop, AS_OF).collect()}
    one = docs[1]
    assert one["discount"] == 20
    assert [(v["id"], v["name"], v["qty"], len(v["sizes"]), len(v["images"]))
            for v in one["variants"]] == [(11, "red", 5, 2, 2), (12, "blue", 5, 1, 0)]
    assert docs[6]["name"] is None and docs[6]["variants"] == []


def test_new_products(shop):
    rows = listings.new_products(shop, AS_OF, 10).where("scope_id = 1")
    assert ordered(rows) == [(3, 7, 1, 0, 0), (2, 8, 1, 0, 0), (1, 10, 3, 20, 80),
                             (1, 10, 3, 0, 0)]
    fixed = listings.new_products_corrected(shop, AS_OF, 10).where("scope_id = 1")
    assert ordered(fixed) == [(3, 7, 1, 0, 0), (2, 4, 1, 0, 0), (1, 10, 3, 20, 80)]


def test_weekly_best(shop):
    assert ordered(sales.weekly_best(shop, AS_OF, 2).where("scope_id = 1")) == [(3, 35, 1, 0, 0)]
    assert sales.weekly_best(shop, AS_OF, 1).where("scope_id = 1").count() == 0
    for n in (1, 2):
        fixed = sales.weekly_best_corrected(shop, AS_OF, n).where("scope_id = 1")
        assert ordered(fixed) == [(3, 7, 1, 0, 0)]


def test_top_sellers(shop):
    assert [(r["productId"], r["units"]) for r in
            sales.top_sellers(shop, AS_OF, 8).orderBy("position").collect()] == [
        (5, 9), (3, 6), (2, 1)]
    assert [(r["productId"], r["units"]) for r in
            sales.top_sellers_corrected(shop, AS_OF, 8).orderBy("position").collect()] == [
        (5, 9), (3, 4)]


def test_search(shop):
    assert ordered(listings.search_products(shop, AS_OF, "runner", 1)) == [
        (4, 0, 1, 0, 0), (1, 10, 3, 20, 80), (1, 10, 3, 0, 0)]
    assert ordered(listings.search_products_corrected(shop, AS_OF, "runner", 1)) == [
        (4, 0, 1, 0, 0)]


def test_collections(shop):
    rows = listings.collection_products(shop, AS_OF).where("collection_id = 1")
    assert ordered(rows) == [(4, 0, 1, 0, 0), (3, 7, 1, 0, 0)]
    page = {r["collection_id"]: r for r in listings.collection_page(shop, AS_OF, 0).collect()}
    assert page[2]["name"] is None and page[2]["total"] == 1
    assert [card(c) for c in page[2]["products"]] == [(5, 9, 1, 10, 45)]


def test_promotions(shop):
    rows = listings.promotion_products(shop, AS_OF, size=41).where("sales_id = 1")
    assert ordered(rows) == [(1, 2, 3, 20, 80)]
    page = {r["sales_id"]: r for r in listings.promotion_page(shop, AS_OF).collect()}
    assert [card(c) for c in page[2]["products"]] == [(2, 4, 1, 0, 0), (1, 10, 3, 0, 0)]
    assert page[2]["total"] == 2
    assert [r["id"] for r in navigation.promotion_header(shop, AS_OF).collect()] == [1]
    assert [r["id"] for r in navigation.active_promotions(shop, AS_OF).collect()] == [1]


def test_navigation(shop):
    assert sorted(r["id"] for r in navigation.parent_categories(shop).collect()) == [1, 2]
    assert sorted(r["id"] for r in navigation.category_detail(shop).collect()) == [1, 2, 3, 4, 5]
    kids = {}
    for r in navigation.category_children(shop).collect():
        kids.setdefault(r["node_id"], set()).add(r["id"])
    assert kids[1] == {2, 3} and kids[3] == {2, 3} and kids[5] == {1, 5} and kids[0] == {1, 5}
    counts = {r["scope_id"]: r["total"] for r in navigation.category_product_counts(shop).collect()}
    assert counts[1] == 4
    menu = [(r["type"], r["id"], [c["id"] for c in (r["children"] or [])])
            for r in navigation.menu(shop, AS_OF).orderBy("position").collect()]
    assert menu == [("sale", 1, []), ("category", 1, [2, 3]), ("category", 2, [4]),
                    ("collection", 1, [])]
    assert [(r["type"], r["id"]) for r in
            navigation.banners(shop, AS_OF).orderBy("position").collect()] == [
        ("sale", 1), ("collection", 1)]


def test_facets(shop):
    assert sorted(r["size"] for r in facets.size_facet(shop).collect()) == [1, 40, 41, 42]
    assert facets.color_facet(shop).count() == 2
    assert facets.max_price(shop).first()["maxPrice"] == Decimal(300)


def test_cards_split_by_effective_discount(shop):
    got = sorted(card(r) for r in card_ops.product_cards(shop, AS_OF).where("id = 2").collect())
    assert got == [(2, 8, 1, 0, 0)]
