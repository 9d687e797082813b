"""Property tests on small random catalogues with NULLs, orphans and repeats.

The catalogues are made up for the test. Cards are checked against a
brute-force join-then-group in Python, positions against a plain window, and
the all-ids forms against their single-id forms.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import newest_first, number_rows, price_order
from vitrine.operators import cards, listings
from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2026, 7, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])



def maybe(strategy):
    return st.one_of(st.none(), strategy)


def ids(hi):
    return st.integers(min_value=0, max_value=hi)


prices = maybe(st.sampled_from([Decimal("0"), Decimal("10.50"), Decimal("99.99")]))
times = maybe(st.sampled_from([dt.datetime(2026, 6, 1), AS_OF, dt.datetime(2026, 8, 1)]))

catalogues = st.fixed_dictionaries({
    "category": st.lists(st.tuples(ids(6), maybe(ids(7))), max_size=6,
                         unique_by=lambda r: r[0]),
    "product": st.lists(st.tuples(ids(12), prices, maybe(ids(7))), max_size=10,
                        unique_by=lambda r: r[0]),
    "variation": st.lists(st.tuples(ids(30), maybe(ids(13)), maybe(ids(3))), max_size=16,
                          unique_by=lambda r: r[0]),
    "size_stock": st.lists(st.tuples(maybe(ids(31)), maybe(st.sampled_from([1, 38, 40])),
                                     maybe(st.sampled_from([-1, 0, 3]))), max_size=30),
    "salespromotion": st.lists(st.tuples(ids(4), maybe(st.sampled_from([0, 20, 50])), times,
                                         times), max_size=4, unique_by=lambda r: r[0]),
    "productsales": st.lists(st.tuples(maybe(ids(13)), maybe(ids(5))), max_size=12),
    "productcollection": st.lists(st.tuples(maybe(ids(2)), maybe(ids(13))), max_size=12),
})


def build(spark, data) -> Catalog:
    def frame(name, rows, cols):
        schema = SCHEMAS[name]
        full = [tuple(dict(zip(cols, r)).get(f.name) for f in schema.fields) for r in rows]
        return spark.createDataFrame(full, schema)

    empty = {n: frame(n, [], []) for n in SCHEMAS}
    return Catalog(**{**empty,
        "category": frame("category", data["category"], ["id", "parentsId"]),
        "product": frame("product", [(i, f"p{i}", p, c) for i, p, c in data["product"]],
                         ["id", "name", "price", "categoryId"]),
        "variation": frame("variation", data["variation"], ["id", "productId", "colorId"]),
        "size_stock": frame("size_stock", data["size_stock"], ["variantId", "size", "quantity"]),
        "salespromotion": frame("salespromotion", data["salespromotion"],
                                ["id", "discount", "timeStart", "timeEnd"]),
        "productsales": frame("productsales", data["productsales"], ["productId", "salesId"]),
        "productcollection": frame("productcollection", data["productcollection"],
                                   ["collectionId", "productId"]),
    })


def brute_cards(data, sizes=()):
    promos = {i: (d if s is not None and e is not None and s <= AS_OF <= e else None)
              for i, d, s, e in data["salespromotion"]}
    out = Counter()
    for pid, price, _ in data["product"]:
        variants = [v for v in data["variation"] if v[1] == pid]
        rows = []
        for vid, _, _ in variants:
            stock = [s for s in data["size_stock"] if s[0] == vid]
            matched = sum(1 for s in stock if s[1] is not None and s[1] in sizes)
            rows += [s[2] for s in stock] * (max(1, matched) if sizes else 1)
        if not rows:
            continue
        ds = [promos.get(sid) for p, sid in data["productsales"] if p == pid] or [None]
        for d in set(ds):
            qs = [q for q in rows if q is not None]
            qty = sum(qs) * ds.count(d) if qs else None
            sale = 0 if d is None or price is None else (100 - d) * price / 100
            out[(pid, qty, len(variants), d or 0, Decimal(sale).quantize(Decimal("0.0001")))] += 1
    return out


def spark_cards(df):
    return Counter((r["id"], r["qty"], r["color"], r["discount"], r["salePrice"])
                   for r in df.collect())


@SETTINGS
@given(data=catalogues)
def test_cards_equal_brute_force_fan_out(spark, data):
    cat = build(spark, data)
    assert spark_cards(cards.product_cards(cat, AS_OF)) == brute_cards(data)


@SETTINGS
@given(data=catalogues)
def test_size_weights_equal_fan_out(spark, data):
    cat = build(spark, data)
    got = spark_cards(cards.cards(cat, AS_OF, sizes=[38, 40]))
    assert got == brute_cards(data, sizes=(38, 40))


@SETTINGS
@given(data=catalogues)
def test_collection_pages_concatenate_to_listing(spark, data):
    cat = build(spark, data)
    full = {}
    for r in listings.collection_products(cat, AS_OF).collect():
        full.setdefault(r["collection_id"], []).append((r["position"], r["id"], r["discount"]))
    for start in (0, 8):
        for r in listings.collection_page(cat, AS_OF, start).collect():
            want = [x[1:] for x in sorted(full.get(r["collection_id"], []))][start:start + 8]
            assert [(c["id"], c["discount"]) for c in r["products"]] == want
            assert r["total"] == len(full.get(r["collection_id"], []))


@SETTINGS
@given(data=catalogues)
def test_scope_listing_pages_equal_filter_pages(spark, data):
    cat = build(spark, data)
    listing = listings.category_listings(cat, AS_OF, "desc")
    scopes = [0] + [c[0] for c in data["category"]]
    for scope in scopes[:3]:
        rows = [(r["id"], r["discount"]) for r in
                listing.where(F.col("scope_id") == scope).orderBy("position").collect()]
        page = listings.filter_products(cat, AS_OF, scope, sort="desc", start=1, limit=3).first()
        assert page["total"] == len(rows)
        assert [(c["id"], c["discount"]) for c in page["products"]] == rows[1:4]


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(sizes=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=5))
def test_positions_equal_window_row_number(spark, sizes):
    rows = [(g, i, i % 3) for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "g long, id long, discount long") \
        .withColumn("salePrice", F.lit(0)).withColumn("promoted", F.lit(False))
    got = number_rows(df, ["g"], newest_first(), id_bits=4)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(*newest_first())))
    assert sorted(got.collect()) == sorted(want.collect())
    priced = df.withColumn("price", F.when(F.col("id") % 7 > 0, F.col("id") % 7))
    for sort in ("asc", "desc"):
        got = number_rows(priced, ["g"], price_order(sort), by_price=True, id_bits=4)
        want = priced.withColumn("position", F.row_number().over(
            Window.partitionBy("g").orderBy(*price_order(sort))))
        order = ["g", "position"]
        assert got.orderBy(order).collect() == want.orderBy(order).collect()
