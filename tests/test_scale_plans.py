"""Plan properties that must hold when the large tables are too big to broadcast.

Automatic broadcasting is switched off, so the plans are the ones a large
catalogue gets: filters reach the scans, the order lines are read once per
ranking, and the fixed-size dimension frames are still broadcast.
"""

import pytest

from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import cards, history, listings, quality, sales

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture()
def large_plans(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "10000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield load_catalog(spark, data_dir("sf0.001"))
    for k, v in before.items():
        spark.conf.set(k, v)


def plan_of(df) -> str:
    """The current physical plan (the final one once an adaptive plan has run)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan.toString()


def scans(plan: str, table: str) -> int:
    return plan.count(f"/{table}.parquet")


def test_time_bounds_reach_the_scans(large_plans):
    plan = plan_of(sales.top_sellers_corrected(large_plans, AS_OF))
    assert "GreaterThanOrEqual(timeOrder" in plan and "LessThanOrEqual(timeOrder" in plan
    plan = plan_of(cards.product_cards(large_plans, AS_OF))
    assert "LessThanOrEqual(timeStart" in plan and "GreaterThanOrEqual(timeEnd" in plan


def test_rankings_read_the_order_lines_once(large_plans):
    for build in (sales.weekly_best, sales.weekly_best_corrected):
        df = build(large_plans, AS_OF)
        df.collect()
        assert scans(plan_of(df), "detailreceipt") <= 1


def test_dimension_frames_stay_broadcast(large_plans):
    plan = plan_of(listings.new_products(large_plans, AS_OF))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan
    plan = plan_of(cards.product_cards(large_plans, AS_OF))
    assert "salespromotion.parquet" in plan.split("BroadcastExchange", 1)[-1]


def test_projections_are_pruned(large_plans):
    plan = plan_of(listings.filter_products(large_plans, AS_OF, 1))
    assert "ReadSchema: struct<variantId:bigint,quantity:bigint>" in plan
    assert "description" not in plan


def test_full_positions_are_lazy_and_take_filters(spark, large_plans):
    spark.sparkContext.setJobGroup("positions", "building the plans")
    collections = listings.collection_products(large_plans, AS_OF).where("collection_id = 3")
    promotions = listings.promotion_products(large_plans, AS_OF).where("sales_id = 3")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("positions")
    for df, table, key in ((collections, "productcollection", "collectionId"),
                           (promotions, "productsales", "salesId")):
        reads = [x for x in df._jdf.queryExecution().executedPlan().toString().split("\n")
                 if f"/{table}.parquet" in x]
        assert any(f"EqualTo({key},3)" in x for x in reads), reads


def test_whole_rows_are_compared_only_where_a_key_repeats(large_plans):
    plan = plan_of(quality._duplicate_row(large_plans, "product"))
    assert "LeftSemi" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_lines_of_a_day_are_counted_without_grouping_receipts(large_plans):
    lines = history.distinct_products_sold_approx(large_plans)
    assert "keys=[receiptId" not in plan_of(lines)
