"""Documents written along a curve: a filter on any column opens few files."""

from collections import Counter

from pyspark.sql import functions as F

from vitrine.llm import sharding


def test_ranges_follow_whole_texts(spark):
    """Sources that share their first letters (made up for the test), one of them on a third of all rows."""
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "https://host05/").when(F.col("id") % 100 == 1, None)
                                    .otherwise(F.format_string("https://host%02d/", F.col("id") % 40)).alias("source"))
    values = sorted(r[0] for r in rows.collect() if r[0] is not None)
    edges = sharding._text_edges(rows, 4)
    assert edges == [values[-(-len(values) * k // 4) - 1] for k in (1, 2, 3)]
    assert sharding._text_edges(rows.limit(0), 4) == [None, None, None]


def test_filters_on_each_column_open_few_files(spark, scratch):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.element_at(F.array(*map(F.lit, ["de", "en", "fr", "pl"])), (F.col("id") % 4 + 1).cast("int")).alias("lang"),
        F.format_string("https://www.host%02d.example/", F.pmod(F.hash("id"), F.lit(16))).alias("source"),
        F.pmod(F.xxhash64("id"), F.lit(10_000)).alias("n_chars"), F.lit(1).alias("key"), F.lit(2).alias("row"), F.lit(3).alias("at"))
    path = f"{scratch}/curve"
    sharding.write_along_curve(docs, path, files=256)
    every = len(spark.read.parquet(f"{path}/documents").inputFiles())
    assert every > 200
    for column, low, high in (("lang", "fr", "fr"), ("source", "https://www.host03.example/", "https://www.host04.example/"), ("n_chars", 100, 900)):
        found = sharding.read_range(spark, path, **{column: (low, high)})
        assert len(found.inputFiles()) < every / 2
        assert Counter(found.collect()) == Counter(docs.where(F.col(column).between(low, high)).collect())
    both = sharding.read_range(spark, path, lang=("de", "de"), n_chars=(0, 500))
    assert len(both.inputFiles()) < every / 8 and both.count() == docs.where("lang = 'de' and n_chars <= 500").count()
    assert sharding.read_range(spark, path, lang=("zz", "zz")).count() == 0


def test_no_documents_and_nulls(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    sharding.write_along_curve(spark.createDataFrame([], schema), f"{scratch}/none")
    assert sharding.read_range(spark, f"{scratch}/none", lang=("a", "z")).count() == 0
    odd = [(1, None, None, None, None), (1, None, None, None, None), (None, "", "", "b", 3)]
    sharding.write_along_curve(spark.createDataFrame(odd, schema), f"{scratch}/odd")
    assert Counter(map(tuple, sharding.read_range(spark, f"{scratch}/odd").collect())) == Counter(odd)
    assert sharding.read_range(spark, f"{scratch}/odd", source=("a", "c")).count() == 1
