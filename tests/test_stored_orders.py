"""Tables stored so that joins need no shuffle and lookups few row groups."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from vitrine.operators import revenue, sales
from vitrine.sources.buckets import RECEIPT_COLUMNS, OrderBuckets, register_order_buckets, with_order_buckets, write_order_buckets
from vitrine.sources.catalog import load_catalog
from vitrine.sources.records import find_records, lookup_records, write_lookup_table


@pytest.fixture(scope="module")
def cat(spark):
    return load_catalog(spark, data_dir("sf0.001"))


def test_lines_meet_their_receipts_without_a_shuffle(cat, spark, scratch):
    stored = OrderBuckets(f"{scratch}/orders", 6, f"t{uuid.uuid4().hex[:8]}_")
    bucketed = write_order_buckets(cat, stored)
    other = spark.newSession()
    register_order_buckets(other, stored)
    for shop in (bucketed, with_order_buckets(load_catalog(other, data_dir("sf0.001")), stored)):
        session = shop.spark
        kept = session.conf.get("spark.sql.autoBroadcastJoinThreshold")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            joined = shop.detailreceipt.join(shop.receipt, F.col("receiptId") == F.col("id"))
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
        finally:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    for name in RECEIPT_COLUMNS:
        assert_same_rows(spark_rows(bucketed.table(name)), spark_rows(cat.table(name)))
        assert len(bucketed.table(name).inputFiles()) <= stored.buckets
    assert_same_rows(spark_rows(revenue.revenue_report(bucketed)), spark_rows(revenue.revenue_report(cat)))
    as_of = cat.latest_order_time()
    assert_same_rows(spark_rows(sales.weekly_best_corrected(bucketed, as_of)), spark_rows(sales.weekly_best_corrected(cat, as_of)))


def rows_scanned(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = spark_rows(df)
        return found, df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookups_skip_row_groups_without_their_keys(cat, spark, scratch):
    rows = cat.variation.select("id", "productId", F.sha2(F.col("id").cast("string"), 256).alias("code")).repartition(12, "id")
    write_lookup_table(rows, f"{scratch}/with", "code", "productId", values=1000)
    rows.write.parquet(f"{scratch}/without")
    table, plain = (spark.read.parquet(f"{scratch}/{x}") for x in ("with", "without"))
    code = rows.first()["code"]
    found, scanned = rows_scanned(find_records(table, "code", [code, None]))
    assert len(found) == 1 and scanned < rows.count() / 4
    assert rows_scanned(find_records(plain, "code", [code]))[1] > 2 * scanned
    keys = [r["productId"] for r in rows.where("productId is not null").select("productId").distinct().limit(25).collect()]
    for wanted in (keys, [*keys[:3], keys[0], None, -1], []):
        assert_same_rows(spark_rows(find_records(table, "productId", wanted)), spark_rows(lookup_records(table, "productId", wanted)))
