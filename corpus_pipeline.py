"""From raw documents to packed token sequences, in five stages.

Each stage takes ``(spark, docs, path)``, where ``path`` is the folder of the tables, and
works on what the stage before it kept. :func:`run` writes each stage's result as a
table and reads it for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontaminate, jaccard, line_templates, packing, quality
from vitrine.llm.tables import stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' common lines."""
    return _measured(quality.keep_good_documents(docs))


def documents_without_recurring_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents without recurring lines; those that had no others go."""
    cut = line_templates.drop_recurring_lines(docs)
    return _measured(cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.keep_one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold no more than traces of benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The documents' token ids with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", documents_without_recurring_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", clean_of_benchmarks),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, path))
    return docs
