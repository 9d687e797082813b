"""Listings from tables stored for them equal those from the catalogue, and read less."""

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from vitrine import load_catalog
from vitrine.operators import listings, shelves

AS_OF = "2026-07-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cat(request, spark):
    return load_catalog(spark, data_dir(request.param))


def files_read(df):
    """Files that each scan of ``df`` reads, after running it."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return [m.get().value() for m in (leaves.apply(i).metrics().get("numFiles") for i in range(leaves.size())) if m.isDefined()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_shelves_answer_filter_requests(cat, scratch):
    stored = shelves.write_shelves(cat, os.path.join(scratch, "shelves"))
    busiest = [r[0] for r in cat.product.groupBy("categoryId").count().orderBy(F.desc("count")).limit(2).collect() if r[0] is not None]
    requests = [dict(cateId=c, colors=colors, sizes=sizes, price_min=low, sort=sort, corrected=corrected)
                for (c, colors, sizes), (low, sort), corrected in product(
                    [(0, [], []), (busiest[0], [], [38, 3]), (busiest[-1], [1, 2, 3, 4, 5], []), (9999, [3, 7, 9], [40, 41, 42])],
                    [(None, "desc"), (40, None)], [False, True])]
    for request in requests:
        one = shelves.filter_shelves(cat, stored, AS_OF, **request)
        assert_same_rows(spark_rows(one), spark_rows(listings.filter_products(cat, AS_OF, **request)))
    page = shelves.filter_shelves(cat, stored, "1999-01-01 00:00:00", busiest[0], start=3, limit=2)  # no promotion runs
    assert_same_rows(spark_rows(page), spark_rows(listings.filter_products(cat, "1999-01-01 00:00:00", busiest[0], start=3, limit=2)))


def test_requests_read_only_their_category(spark, scratch):
    cat = load_catalog(spark, data_dir("sf0.001"))
    stored = shelves.write_shelves(cat, os.path.join(scratch, "shelves"))
    leaf = (cat.category.join(cat.category.select(F.col("parentsId").alias("id")), "id", "left_anti")
            .join(cat.product.select(F.col("categoryId").alias("id")), "id").first()["id"])
    folder = os.path.join(scratch, "shelves", f"categoryId={leaf}")
    held = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    assert set(files_read(shelves.filter_shelves(cat, stored, AS_OF, leaf))) == {held} and len(stored.inputFiles()) > 10 * held


def test_searches_through_the_index_equal_plain_ones(cat, spark, scratch):
    stored = shelves.write_shelves(cat, os.path.join(scratch, "shelves"))
    index = os.path.join(scratch, "names")
    shelves.write_name_index(stored, index)
    name = stored.where("length(name) > 8").first()["name"]
    for pattern in ("boot", name, name[1:5].upper() + "%" + name[-3:], "oo", "", "%", "no name has this", name[:3] + "_" + name[4:]):
        for corrected in (False, True):
            found = shelves.search_shelves(cat, stored, index, AS_OF, pattern, 10, corrected=corrected)
            assert_same_rows(spark_rows(found), spark_rows(listings.search_products(cat, AS_OF, pattern, 10, corrected=corrected)))
    every = len(spark.read.parquet(f"{index}/names").inputFiles())
    assert sum(files_read(shelves.matching_names(cat, index, name))) < every / 10


def test_pages_follow_the_last_card(cat, scratch):
    stored = shelves.write_shelves(cat, os.path.join(scratch, "shelves"))
    busiest = (cat.product.join(cat.category.select(F.col("id").alias("categoryId")), "categoryId")
               .groupBy("categoryId").count().orderBy(F.desc("count")).first()["categoryId"])
    for sort, corrected in (("asc", False), ("desc", True)):
        whole = listings.filter_products(cat, AS_OF, busiest, sort=sort, limit=10**6, corrected=corrected).first()["products"]
        size, paged, last = len(whole) // 4 + 1, [], None
        while page := shelves.next_cards(cat, stored, AS_OF, busiest, last, sort=sort, limit=size, corrected=corrected).collect():
            paged, last = paged + [r[:-1] for r in page], page[-1]
        assert len(paged) > size and paged == [tuple(r) for r in whole]


def test_equal_prices_and_missing_ones_are_paged_whole(spark, cat, scratch):
    """Ties at every step: one price or none, and a running promotion of 0 % beside another."""
    few = cat.product.orderBy("id").limit(12).withColumn("price", F.when(F.col("id") % 2 == 0, F.lit("9.50").cast("decimal(12,2)")))
    ids = few.select(F.col("id").alias("productId"), F.explode(F.expr("array(1L, 2L, 3L)")).alias("salesId"))
    offers = spark.createDataFrame([(1, 0), (2, 30), (3, None)], "id bigint, discount int").select(
        "id", "discount", F.lit("2026-01-01").cast("timestamp_ntz").alias("timeStart"), F.lit("2027-01-01").cast("timestamp_ntz").alias("timeEnd"))
    shop = cat.replace(product=few.withColumn("categoryId", F.lit(5).cast("bigint")), productsales=ids, salespromotion=offers,
                       category=spark.createDataFrame([(5, 0)], "id bigint, parentsId bigint"))
    stored = shelves.write_shelves(shop, os.path.join(scratch, "shelves"))
    whole = listings.filter_products(shop, AS_OF, 5, limit=1000).first()["products"]
    paged, last = [], None
    while page := shelves.next_cards(shop, stored, AS_OF, 5, last, limit=1).collect():
        paged, last = paged + [page[0][:-1]], page[0]
    assert len(paged) > 12 and paged == [tuple(r) for r in whole]
