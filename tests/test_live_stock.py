"""Remaining stock while orders arrive, in any order of files and over restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, render, spark_rows
from tests.conftest import data_dir
from vitrine.sources.catalog import load_catalog, read_table
from vitrine.streaming import stock


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_over_restarts(folder, spark, duck_small, duck_odd, scratch, monkeypatch):
    monkeypatch.setattr(stock, "FULL", 2)
    cat, feed = load_catalog(spark, data_dir(folder)), read_table(spark, data_dir(folder), "orderline_feed")
    source, root, progress = (f"{scratch}/{x}" for x in ("feed", "stock", "progress"))
    assert {r["units"] for r in spark_rows(stock.current_stock(cat, root))} == {0}
    # later arrivals are delivered first
    late = F.coalesce(F.col("timeArrived") > F.lit(dt.datetime(2027, 1, 10)), F.lit(True))
    feed.where(late).repartition(3, "timeArrived").write.parquet(source)
    stock.live_stock(cat, source, root, progress, files_per_batch=1)
    feed.where(~late).union(feed.limit(20)).repartition(2).write.mode("append").parquet(source)
    found = stock.live_stock(cat, source, root, progress, files_per_batch=1)
    lines = render("order_intake_stream", "vitrine.streaming")
    con = duck_small if folder == "sf0.001" else duck_odd
    assert_matches_sql(found, con, "live_stock", "vitrine.streaming", lines=lines)
    rows = spark_rows(found)
    assert len(rows) == cat.product.count() and any(r["sold_out_at"] for r in rows)


def test_a_batch_taken_again_changes_nothing(spark, scratch):
    """Orders made up for the test: a line sent again as another product, returns, and no time."""
    at = lambda minute: dt.datetime(2027, 1, 1, 10 + minute // 60, minute % 60)
    cat = load_catalog(spark, data_dir("sf0.001"))
    cat = cat.replace(product=cat.product.limit(4).withColumn("id", F.row_number().over(
        stock.Window.orderBy("id")).cast("bigint")), variation=cat.variation.limit(3).withColumn("id", F.row_number().over(
            stock.Window.orderBy("id")).cast("bigint")).withColumn("productId", F.col("id")),
        size_stock=spark.createDataFrame([(1, 40, 5), (2, 40, 3), (2, 40, None), (3, 1, -1)], cat.size_stock.schema))
    batches = [[(1, 9, at(90), 1, 3, at(95)), (2, 9, at(30), 1, 2, at(96)), (3, 9, None, 2, 3, at(97)), (4, 9, at(1), 3, 1, at(2))],
               [(1, 9, at(90), 2, 3, at(91)), (5, 9, at(10), 1, 9, at(98)), (6, 9, at(20), 1, -8, at(99)), (7, 9, at(5), 77, 1, at(5))]]
    expected = [{1: (5, 5, 0, at(90)), 2: (3, 3, 0, None), 3: (-1, 1, -2, None), 4: (0, 0, 0, None)},
                {1: (5, 3, 2, at(10)), 2: (3, 6, -3, at(90)), 3: (-1, 1, -2, None), 4: (0, 0, 0, None)}]
    for number, lines in enumerate(batches):
        for _ in range(2):
            stock.take_sales(cat, scratch, spark.createDataFrame(lines, stock.FEED), number)
            assert {r[0]: tuple(r[1:]) for r in stock.current_stock(cat, scratch).collect()} == expected[number]
