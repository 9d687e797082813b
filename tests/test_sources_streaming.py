"""Loading, lookups, appends, the day-partitioned write and the streaming jobs."""

import datetime as dt
import os
from decimal import Decimal
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, duck_rows, render, spark_rows
from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import history, listings
from vitrine.sources import batches, load, order_lines, records
from vitrine.sources.catalog import read_table
from vitrine.sources.schemas import TABLES
from vitrine.streaming import jobs as streams

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, duck_small, duck_odd):
    con = duck_small if request.param == "sf0.001" else duck_odd
    return request.param, load_catalog(spark, data_dir(request.param)), con


def test_catalogue_load(setup, spark, scratch):
    name, _, con = setup
    report = load.catalogue_load(spark, data_dir(name), os.path.join(scratch, "q"),
                                 view_prefix="kept_")
    assert_matches_sql(report, con, "catalogue_load", package="vitrine.sources")
    for table in TABLES:
        assert spark.table("kept_" + table).count() == \
            report.where(F.col("table_name") == table).first()["rows_kept"]
    rejected = spark.read.parquet(os.path.join(scratch, "q", "product"))
    assert set(r["reject_reason"] for r in rejected.collect()) <= {"null_id", "duplicate_id"}
    kept = load.kept_catalog(spark, "kept_")
    assert kept.product.count() == report.where(F.col("table_name") == "product").first()["rows_kept"]
    assert kept.product.groupBy("id").count().where("count > 1").count() == 0
    from vitrine.operators import cards
    from vitrine.sources.catalog import catalog_from_views
    same = catalog_from_views(spark, "kept_")
    assert cards.product_cards(same, AS_OF).count() == cards.product_cards(kept, AS_OF).count()


def test_catalogue_load_rejects_wrong_types(spark, scratch):
    root = os.path.join(scratch, "bad")
    for table in TABLES:
        df = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
        if table == "color":
            df = df.withColumn("id", F.col("id").cast("string"))
        df.write.parquet(os.path.join(root, f"{table}.parquet"))
    with pytest.raises(load.SchemaMismatch):
        load.catalogue_load(spark, root, os.path.join(scratch, "q"))


def test_lookup_records(setup, spark):
    _, cat, _ = setup
    rows = cat.product.collect()
    names = [r["name"] for r in rows if r["name"]][:5]
    keys = names + [names[0], names[0].upper(), None, "no such name"]
    got = records.lookup_records(cat.product, "name", keys).collect()
    want = [r for r in rows if r["name"] is not None and r["name"] in set(names)]
    assert sorted(map(str, got)) == sorted(map(str, want))
    ids = [rows[0]["id"], rows[1]["id"], rows[1]["id"]]
    assert records.lookup_records(cat.product, "id", ids).count() == 2
    assert records.lookup_records(cat.product, "id", []).count() == 0


def test_append_with_ids(setup, spark, scratch):
    name, cat, _ = setup
    table = os.path.join(scratch, "product")
    cat.product.write.parquet(table)
    before = spark.read.parquet(table)
    top, n_before = before.agg(F.max("id")).first()[0], before.count()
    batch = cat.product.where(F.col("price").isNull() | (F.col("price") > 100)).drop("id")
    batch = batch.unionByName(batch.limit(3))
    out = records.append_with_ids(spark, table, batch, os.path.join(scratch, "stage")).collect()
    assert len(out) == batch.count()
    ids = [r["id"] for r in out]
    assert len(set(ids)) == len(ids) and min(ids) > top
    after = batches.read_batches(spark, table, cat.product.schema)
    assert after.count() == n_before + len(out)
    stored = after.where(F.col("id") > top).collect()
    assert sorted(map(str, stored)) == sorted(map(str, out))


def test_bulk_append(setup, spark, scratch):
    _, cat, _ = setup
    table = os.path.join(scratch, "lines")
    cat.detailreceipt.write.parquet(table)
    batch = cat.detailreceipt.where(F.col("quantity") > 3)
    batch = batch.unionByName(batch)
    returned = records.bulk_append(table, batch.select("quantity", "productId", "receiptId"))
    assert_same_rows(spark_rows(returned), spark_rows(batch))
    after = batches.read_batches(spark, table, cat.detailreceipt.schema)
    assert_same_rows(spark_rows(after),
                     spark_rows(cat.detailreceipt) + spark_rows(batch))


def test_stopped_appends_leave_the_tables_unchanged(setup, spark, scratch, monkeypatch):
    _, cat, _ = setup
    tables = {"product": cat.product.limit(50), "detailreceipt": cat.detailreceipt.limit(50)}
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    now = lambda name: spark_rows(read_table(spark, scratch, name))
    before = {name: now(name) for name in tables}
    products, lines = cat.product.limit(5).drop("id"), cat.detailreceipt.limit(7)
    appends = {"product": lambda: records.append_with_ids(spark, os.path.join(scratch, "product.parquet"), products, os.path.join(scratch, "stage")),
               "detailreceipt": lambda: records.bulk_append(os.path.join(scratch, "detailreceipt.parquet"), lines, name="monday")}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # all is written, but not yet shown
        patch.setattr(batches, "show", stop)
        for append in appends.values():
            with pytest.raises(KeyboardInterrupt):
                append()
    assert {name: now(name) for name in tables} == before
    broken = lines.withColumn("quantity", F.when(F.col("quantity") > 0, F.raise_error("stopped")).otherwise(1).cast("long"))
    with pytest.raises(Exception, match="stopped"):  # some tasks fail
        records.bulk_append(os.path.join(scratch, "detailreceipt.parquet"), broken)
    assert now("detailreceipt") == before["detailreceipt"]
    for append in appends.values():
        append()
    appends["detailreceipt"]()  # sent again under its name
    assert [len(now(name)) for name in tables] == [55, 57]


def test_order_lines_by_day_write(setup, spark, scratch):
    _, cat, con = setup
    out = os.path.join(scratch, "by_day")
    first = order_lines.write_order_lines_by_day(cat, out)
    assert_matches_sql(first, con, "order_lines_by_day_write", package="vitrine.sources")
    again = order_lines.write_order_lines_by_day(cat, out)
    assert again.count() == cat.detailreceipt.count()
    assert any(d.endswith("__HIVE_DEFAULT_PARTITION__") for d in os.listdir(out)) or \
        first.where(F.col("order_day").isNull()).count() == 0


def _arriving_files(spark, cat, folder, parts=6):
    staged = os.path.join(folder, "staged")
    cat.detailreceipt.repartitionByRange(parts, "receiptId").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _deliver(files, source):
    os.makedirs(source, exist_ok=True)
    # Arrival order is modification-time order; copies made within one
    # millisecond would tie, so each delivered file is stamped one second later.
    stamp = time.time() + len(os.listdir(source))
    for i, f in enumerate(files):
        target = shutil.copy(f, source)
        os.utime(target, (stamp + i, stamp + i))


def test_stream_ingest_survives_restart(setup, spark, scratch):
    _, cat, con = setup
    files = _arriving_files(spark, cat, scratch)
    src, sink, ck = (os.path.join(scratch, x) for x in ("src", "sink", "ck"))
    _deliver(files[:3], src)
    streams.ingest_order_lines(spark, src, sink, ck, files_per_batch=1)
    _deliver(files[3:], src)
    final = streams.ingest_order_lines(spark, src, sink, ck, files_per_batch=2)
    assert_matches_sql(final, con, "order_lines_stream_ingest", package="vitrine.streaming")


def test_weekly_best_stream_survives_restart(setup, spark, scratch):
    _, cat, con = setup
    files = _arriving_files(spark, cat, scratch)
    src, sink, ck = (os.path.join(scratch, x) for x in ("src", "sink", "ck"))
    _deliver(files[:4], src)
    streams.weekly_best_stream(spark, src, cat.receipt, sink, ck, n=5, files_per_batch=2)
    _deliver(files[4:], src)
    final = streams.weekly_best_stream(spark, src, cat.receipt, sink, ck, n=5)
    assert_matches_sql(final, con, "weekly_best_stream", package="vitrine.streaming", n=5)


def test_filter_requests_batch_equals_single_requests(setup, spark):
    _, cat, _ = setup
    rows = [
        (1, 1, [], [], "asc", None, None, 0, 8),
        (2, 2, [3, 4, 5, 6, 7, 8], [38, 39, 40, 3], "desc", 10, 200, 3, 20),
        (3, 0, None, [36], None, None, 150, 0, 1000),
        (4, 9, [1, 2], None, "DESC", 0, None, 500, 5),
        (5, 1, [], [], "asc", None, None, -1, 8),
        (6, 4, [], [35, 36, 37], "desc", None, None, 0, 0),
        (7, 99999, [], [], "asc", None, None, 0, 8),
        (8, 9999, [], [], "asc", None, None, 0, 8),  # known only as a parent
        (9, 4, [], [], "asc", None, None, 8, 2147483647),
    ]
    schema = ("request_id bigint, cateId bigint, colors array<bigint>, sizes array<int>, "
              "sort string, price_min decimal(12,2), price_max decimal(12,2), start int, "
              "limit int")
    as_decimal = [r[:5] + tuple(None if v is None else Decimal(v) for v in r[5:7]) + r[7:]
                  for r in rows]
    requests = spark.createDataFrame(as_decimal, schema)
    got = {r["request_id"]: r for r in
           listings.filter_requests_batch(cat, AS_OF, requests).collect()}
    assert set(got) == {1, 2, 3, 4, 6, 7, 8, 9}
    for (rid, cate, colors, sizes, sort, lo, hi, start, limit) in rows:
        if start < 0:
            continue
        one = listings.filter_products(cat, AS_OF, cate, colors or [], sizes or [], sort, lo, hi,
                                       start, limit).first()
        assert got[rid]["total"] == one["total"], rid
        assert got[rid]["products"] == one["products"], rid


def test_reference_sql_renders(setup):
    _, _, con = setup
    rows = duck_rows(con, render("weekly_best_stream", package="vitrine.streaming", n=3))
    assert rows and all(r["position"] <= 3 for r in rows)


def test_day_partitioned_lines_give_same_rollups(setup, spark, scratch):
    name, cat, _ = setup
    out = os.path.join(scratch, "by_day")
    order_lines.write_order_lines_by_day(cat, out)
    timed = load_catalog(spark, data_dir(name), timed_lines_dir=out)
    from vitrine.operators import sales
    for as_of in (AS_OF, "2026-12-31 23:59:59", "2026-03-02 00:00:00"):
        for fn in (sales.top_sellers, sales.top_sellers_corrected):
            assert spark_rows(fn(timed, as_of, 20)) == spark_rows(fn(cat, as_of, 20))
    first, last = dt.date(2026, 2, 20), dt.date(2026, 3, 10)
    assert_same_rows(spark_rows(history.weekly_best_history(timed, first, last)),
                     spark_rows(history.weekly_best_history(cat, first, last)))
    assert_same_rows(spark_rows(history.daily_units_by_product(timed)),
                     spark_rows(history.daily_units_by_product(cat)))
    pruned = sales.top_sellers(timed, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_day" in pruned


def test_free_form_queries_over_views(setup, spark):
    name, cat, con = setup
    from vitrine.sources.catalog import query_catalog
    sql = ("SELECT categoryId, count(*) AS n FROM product WHERE price IS NOT NULL "
           "GROUP BY categoryId")
    got = query_catalog(spark, data_dir(name), sql)
    assert_same_rows(spark_rows(got), duck_rows(con, sql))
