"""Cards and best sellers against their reference SQL on stored and odd tables."""

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import cards, sales

INSTANTS = ["2026-07-01 00:00:00", "2026-01-06 08:17:15", "2026-12-31 23:59:59"]


def sql_ts(value: str) -> str:
    return f"TIMESTAMP '{value}'"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    con = duck_small if request.param == "sf0.001" else duck_odd
    return load_catalog(spark, data_dir(request.param)), con


@pytest.mark.parametrize("as_of", INSTANTS)
def test_product_cards(setup, as_of):
    cat, con = setup
    assert_matches_sql(cards.product_cards(cat, as_of), con, "product_cards", as_of=sql_ts(as_of))


@pytest.mark.parametrize("as_of", INSTANTS)
def test_product_cards_corrected(setup, as_of):
    cat, con = setup
    assert_matches_sql(cards.product_cards_corrected(cat, as_of), con, "product_cards_corrected",
                       as_of=sql_ts(as_of))


@pytest.mark.parametrize("as_of,n", [("2026-07-01 00:00:00", 8), ("2026-03-15 12:00:00", 30)])
def test_top_sellers(setup, as_of, n):
    cat, con = setup
    assert_matches_sql(sales.top_sellers(cat, as_of, n), con, "top_sellers", as_of=sql_ts(as_of),
                       n=n)
    assert_matches_sql(sales.top_sellers_corrected(cat, as_of, n), con, "top_sellers_corrected",
                       as_of=sql_ts(as_of), n=n)


@pytest.mark.parametrize("as_of,n", [("2026-07-01 00:00:00", 8), ("2026-10-01 00:00:00", 40)])
def test_weekly_best(setup, as_of, n):
    cat, con = setup
    assert_matches_sql(sales.weekly_best(cat, as_of, n), con, "weekly_best", as_of=sql_ts(as_of),
                       n=n)
    assert_matches_sql(sales.weekly_best_corrected(cat, as_of, n), con, "weekly_best_corrected",
                       as_of=sql_ts(as_of), n=n)


def test_single_scope_equals_all_scopes_filtered(setup):
    from pyspark.sql import functions as F
    cat, _ = setup
    every = sales.weekly_best(cat, "2026-07-01 00:00:00", 20)
    for scope in [r["scope_id"] for r in every.select("scope_id").distinct().collect()][:4]:
        one = sales.weekly_best(cat, "2026-07-01 00:00:00", 20, scope_id=scope)
        assert sorted(one.collect()) == sorted(every.where(F.col("scope_id") == scope).collect())


def test_written_product_stock_gives_same_listings(setup, spark, scratch):
    import os
    from tests.compare import assert_same_rows, spark_rows
    from vitrine.operators import listings
    cat, _ = setup
    path = os.path.join(scratch, "stock")
    shared = cat.replace(product_stock=cards.write_product_stock(cat, path))
    as_of = "2026-07-01 00:00:00"
    assert_same_rows(spark_rows(cards.product_cards(shared, as_of)),
                     spark_rows(cards.product_cards(cat, as_of)))
    assert_same_rows(spark_rows(listings.new_products(shared, as_of)),
                     spark_rows(listings.new_products(cat, as_of)))
    assert_same_rows(spark_rows(listings.filter_products(shared, as_of, 1, [2], [38])),
                     spark_rows(listings.filter_products(cat, as_of, 1, [2], [38])))
    plan = cards.product_cards(shared, as_of)._jdf.queryExecution().executedPlan().toString()
    assert "size_stock.parquet" not in plan
