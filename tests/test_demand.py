"""Searches, recommendations, restocking and the intake of new order lines."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, spark_rows
from tests.conftest import data_dir
from vitrine.operators import facets, listings
from vitrine.sources.catalog import load_catalog, read_table
from vitrine.streaming import intake

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    folder = data_dir(request.param)
    return folder, load_catalog(spark, folder), duck_small if request.param == "sf0.001" else duck_odd


@pytest.mark.parametrize("most", [0, 3, 50])
def test_low_stock_sizes(setup, most):
    _, cat, con = setup
    assert_matches_sql(facets.low_stock_sizes(cat, most), con, "low_stock_sizes", max_units=most)


def test_intake_counts_each_line_once_over_restarts(setup, spark, scratch):
    folder, cat, con = setup
    feed = read_table(spark, folder, "orderline_feed")
    source, taken, progress = (f"{scratch}/{x}" for x in ("feed", "taken", "progress"))
    assert intake.taken_lines(spark, taken).count() == 0
    # later arrivals are delivered first
    late = F.coalesce(F.col("timeArrived") > F.lit(dt.datetime(2027, 1, 10)), F.lit(True))
    feed.where(late).repartition(2).write.parquet(source)
    intake.take_order_lines(spark, source, taken, progress, files_per_batch=1)
    cat.receipt.write.parquet(f"{scratch}/receipt.parquet")
    cat.detailreceipt.write.parquet(f"{scratch}/detailreceipt.parquet")
    intake.store_taken_orders(spark, scratch, taken)
    feed.where(~late).union(feed.limit(20)).repartition(2).write.mode("append").parquet(source)
    lines = intake.take_order_lines(spark, source, taken, progress, files_per_batch=1)
    assert_matches_sql(lines, con, "order_intake_stream", "vitrine.streaming")
    both = intake.with_taken_orders(cat, lines)
    assert both.detailreceipt.count() == cat.detailreceipt.count() + lines.count()
    new = lines.where("receiptId is not null").select("receiptId").distinct().join(
        cat.receipt, F.col("receiptId") == F.col("id"), "left_anti").count()
    assert both.receipt.count() == cat.receipt.count() + new
    for _ in range(2):  # the tables hold each line once, also after another run
        intake.store_taken_orders(spark, scratch, taken)
    for name in ("receipt", "detailreceipt"):
        assert_same_rows(spark_rows(read_table(spark, scratch, name)), spark_rows(both.table(name)))


def test_logged_filter_requests_equal_single_requests(setup, spark):
    folder, cat, _ = setup
    log = read_table(spark, folder, "filter_log")
    got = {r["request_id"]: r for r in listings.filter_requests_batch(cat, AS_OF, log).collect()}
    valid = log.where("start >= 0 and limit >= 0").orderBy("request_id").collect()
    assert sorted(got) == [r["request_id"] for r in valid]
    for r in [r for r in valid if r["cateId"] is not None][:12]:
        one = listings.filter_products(cat, AS_OF, r["cateId"], r["colors"] or [], r["sizes"] or [], r["sort"],
                                       r["price_min"], r["price_max"], r["start"], r["limit"])
        assert_same_rows(spark_rows(one), [x for x in spark_rows(spark.createDataFrame(
            [(got[r["request_id"]]["total"], got[r["request_id"]]["products"])], one.schema))])
    assert all(got[r["request_id"]]["total"] == 0 for r in valid if r["cateId"] is None)


def test_filter_lists_send_on_their_first_cards_only(setup, monkeypatch):
    _, cat, _ = setup
    cards = pa.table({"id": pa.array(range(1, 101)), "cents": pa.array([None, *[i % 7 * 100 for i in range(99)]], pa.int64()),
                      "colors": pa.array([[i % 3] for i in range(100)], pa.list_(pa.int64())), "turn": pa.array([0] * 100),
                      "d": pa.nulls(100, pa.int32()), "links": pa.nulls(100, pa.int64())})
    filters = pa.table({"list": [b"a", b"b"], "falling": [False, True], "low": pa.array([None, 100], pa.int64()),
                        "high": pa.array([None, 500], pa.int64()), "colors": pa.array([[], [2, None]], pa.list_(pa.int64())), "page_end": [3, 5]})
    sent = listings._first_cards(cards, filters).select(["list", "id"]).to_pylist()
    listed = [i for i in range(2, 101) if (i - 2) % 7 in range(1, 6) and (i - 1) % 3 == 2]
    assert [r["id"] for r in sent if r["list"] == b"a"] == [1, 100, 93]
    assert [r["id"] for r in sent if r["list"] == b"b"] == sorted(listed, key=lambda i: (-((i - 2) % 7), -i))[:5]
    # a category cut into many blocks gives the same pages
    log = read_table(cat.spark, setup[0], "filter_log").where("request_id <= 300")
    whole = spark_rows(listings.filter_requests_batch(cat, AS_OF, log))
    monkeypatch.setattr(listings, "CARD_BLOCK", 7)
    assert_same_rows(spark_rows(listings.filter_requests_batch(cat, AS_OF, log)), whole)
