"""Listings against their reference SQL on stored and odd tables."""

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import listings

AS_OF = "2026-07-01 00:00:00"
TS = f"TIMESTAMP '{AS_OF}'"


def sql_list(values) -> str:
    return "[" + ", ".join(str(v) for v in values) + "]::BIGINT[]"


def sql_text(value) -> str:
    return "NULL" if value is None else "'" + value.replace("'", "''") + "'"


def sql_value(value) -> str:
    return "NULL" if value is None else str(value)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    con = duck_small if request.param == "sf0.001" else duck_odd
    return load_catalog(spark, data_dir(request.param)), con


FILTERS = [
    dict(cateId=9999, colors=[], sizes=[], sort="asc", price_min=None, price_max=None, start=0,
         limit=50),  # known only as a parent
    dict(cateId=1, colors=[], sizes=[], sort="asc", price_min=None, price_max=None, start=0,
         limit=8),
    dict(cateId=2, colors=[3, 4, 5, 6, 7, 8, 9, 10], sizes=[38, 39, 40, 3, 4], sort="desc",
         price_min=10, price_max=200, start=3, limit=20),
    dict(cateId=0, colors=[], sizes=[36], sort=None, price_min=None, price_max=150, start=0,
         limit=1000),
    dict(cateId=9, colors=[1, 2], sizes=[], sort="DESC", price_min=0, price_max=None,
         start=500, limit=5),
]


@pytest.mark.parametrize("args", FILTERS)
@pytest.mark.parametrize("corrected", [False, True])
def test_filter_products(setup, args, corrected):
    cat, con = setup
    df = listings.filter_products(cat, AS_OF, corrected=corrected, **args)
    name = "filter_products_corrected" if corrected else "filter_products"
    assert_matches_sql(df, con, name, as_of=TS, cateId=args["cateId"],
                       colors=sql_list(args["colors"]), sizes=sql_list(args["sizes"]),
                       sort=sql_text(args["sort"]), price_min=sql_value(args["price_min"]),
                       price_max=sql_value(args["price_max"]), start=args["start"],
                       limit=args["limit"])


def test_filter_products_rejects_negative_paging(setup):
    cat, _ = setup
    with pytest.raises(ValueError):
        listings.filter_products(cat, AS_OF, 1, start=-1)
    with pytest.raises(ValueError):
        listings.filter_products(cat, AS_OF, 1, limit=-1)


@pytest.mark.parametrize("sort", ["asc", "desc"])
def test_category_listings(setup, sort):
    cat, con = setup
    assert_matches_sql(listings.category_listings(cat, AS_OF, sort), con, "category_listings",
                       as_of=TS, sort=sql_text(sort))


PATTERNS = ["", "a", "RUN", "%", "_", "e_s", "\\", "deal 1", "ä", "o%o", "zzzz", "sat%jack",
            "lin_n t", "ÉE"]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_search_products(setup, pattern):
    cat, con = setup
    assert_matches_sql(listings.search_products(cat, AS_OF, pattern, 5), con, "search_products",
                       as_of=TS, pattern=sql_text(pattern), n=5)
    assert_matches_sql(listings.search_products_corrected(cat, AS_OF, pattern, 5), con,
                       "search_products_corrected", as_of=TS, pattern=sql_text(pattern), n=5)


def test_search_products_batch_equals_single_searches(setup, spark):
    cat, _ = setup
    patterns = spark.createDataFrame([(p,) for p in PATTERNS + ["Run", "a"]], "pattern string")
    batch = listings.search_products_batch(cat, AS_OF, patterns, 5)
    got = {(r["pattern"], r["position"], r["id"], r["discount"], r["qty"]) for r in batch.collect()}
    want = set()
    for p in set(PATTERNS + ["Run"]):
        for r in listings.search_products(cat, AS_OF, p, 5).collect():
            want.add((p, r["position"], r["id"], r["discount"], r["qty"]))
    assert got == want
    assert batch.count() == len(want)


@pytest.mark.parametrize("corrected", [False, True])
def test_collection_products(setup, corrected):
    cat, con = setup
    df = listings.collection_products(cat, AS_OF, corrected=corrected)
    name = "collection_products_corrected" if corrected else "collection_products"
    assert_matches_sql(df, con, name, as_of=TS)


@pytest.mark.parametrize("start", [0, 8, 30])
def test_collection_page(setup, start):
    cat, con = setup
    assert_matches_sql(listings.collection_page(cat, AS_OF, start), con, "collection_page",
                       as_of=TS, start=start)


@pytest.mark.parametrize("size,cateId", [(None, None), (40, None), (None, 1), (3, 2)])
def test_promotion_products(setup, size, cateId):
    cat, con = setup
    assert_matches_sql(listings.promotion_products(cat, AS_OF, size, cateId), con,
                       "promotion_products", as_of=TS, size=sql_value(size),
                       cateId=sql_value(cateId))


@pytest.mark.parametrize("start", [None, 0, 8])
def test_promotion_page(setup, start):
    cat, con = setup
    assert_matches_sql(listings.promotion_page(cat, AS_OF, None, None, start), con,
                       "promotion_page", as_of=TS, size="NULL", cateId="NULL",
                       start=sql_value(start))
