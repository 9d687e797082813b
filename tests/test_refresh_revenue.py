"""Documents refreshed by their changes, and revenue at the prices of the day."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, render, spark_rows
from tests.conftest import data_dir
from vitrine.operators import refresh, revenue
from vitrine.operators.documents import product_details
from vitrine.sources.batches import read_batches
from vitrine.sources.catalog import load_catalog
from vitrine.sources.order_lines import write_order_lines_by_day

BEFORE, AFTER = "2026-06-01 00:00:00", "2026-07-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    return load_catalog(spark, data_dir(request.param)), duck_small if request.param == "sf0.001" else duck_odd


def test_refresh_writes_the_documents_that_differ(setup, scratch):
    cat, con = setup
    path = f"{scratch}/details"
    first = refresh.refresh_product_details(cat, BEFORE, path)
    assert {r["change"] for r in first.select("change").distinct().collect()} == {"new"}
    assert first.count() == cat.product.count()
    changes = refresh.refresh_product_details(cat, AFTER, path)
    at = lambda t: render("product_details", as_of=f"TIMESTAMP '{t}'")
    assert_matches_sql(changes, con, "product_details_refresh", published=at(BEFORE), current=at(AFTER))
    assert 0 < changes.count() < first.count()
    now = product_details(cat, AFTER)
    assert_same_rows(spark_rows(refresh.published_documents(cat.spark, path, now.schema)), spark_rows(now))
    assert refresh.refresh_product_details(cat, AFTER, path).count() == 0


def test_refresh_follows_new_changed_and_removed_products(spark, scratch):
    schema = "id long, text string, parts array<struct<size:int,n:long>>"
    state = lambda *rows: spark.createDataFrame(rows, schema)
    path = f"{scratch}/documents"
    steps = [
        (state(), {}),
        (state((1, "a", []), (2, None, None), (3, "c", [(1, None)])), {1: "new", 2: "new", 3: "new"}),
        (state((1, "a", None), (2, "", None), (3, "c", [(1, None)])), {1: "changed", 2: "changed"}),
        (state((1, "a", None), (3, "c", [(None, 1)])), {2: "removed", 3: "changed"}),
        (state((1, "a", None), (2, "", None), (3, "c", [(None, 1)])), {2: "new"}),
        (state(), {1: "removed", 2: "removed", 3: "removed"}),
    ]
    for documents, expected in steps:
        got = refresh.refresh_documents(documents, path)
        assert {r["id"]: r["change"] for r in got.collect()} == expected
        assert all(r["text"] is None and r["parts"] is None for r in got.where("change = 'removed'").collect())
        assert_same_rows(spark_rows(refresh.published_documents(spark, path, documents.schema)), spark_rows(documents))


def test_revenue_report(setup, scratch):
    cat, con = setup
    report = revenue.revenue_report(cat)
    assert_matches_sql(report, con, "revenue_report")
    by_day = cat.replace(timed_lines=write_order_lines_by_day(cat, f"{scratch}/lines"))
    assert_same_rows(spark_rows(revenue.revenue_report(by_day)), spark_rows(report))
