"""Ready-to-run jobs over a folder of tables, ``job(spark, path)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (decontaminate, html_text, jaccard, line_templates, packing, quality, sharding, surrogates,
                         token_files, warc)
from vitrine.llm.tables import shared_folder


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document piece in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, path, "documents"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Write the pages as web archives and list the records read back."""
    archive = shared_folder(spark)
    warc.write_pages(table(spark, path, "pages"), archive)
    records = (spark.read.format("warc").option("verify", "true")
               .schema("record_id string, record_type string, refers_to string, "
                       "payload_digest string, payload_bytes long").load(archive))
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def curve_shards(spark: SparkSession, path: str) -> DataFrame:
    """Eight shards of equal bytes along a Hilbert curve through language, source and length."""
    placed = sharding.hilbert_shards(table(spark, path, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_files_read(spark: SparkSession, path: str) -> DataFrame:
    """Write the documents as token files and sum up what is read back."""
    files = token_files.write_token_files(table(spark, path, "documents"), shared_folder(spark))
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Component of every document under links of Jaccard similarity 0.8 on five-word shingles."""
    found = jaccard.similar_documents(table(spark, path, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge_documents(table(spark, path, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_recurring_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(table(spark, path, "documents"))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up a twentieth of it."""
    found = decontaminate.contamination(table(spark, path, "documents"), table(spark, path, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def documents_with_surrogates(spark: SparkSession, path: str, key: str = "vitrine") -> DataFrame:
    """Every document with surrogates for its personal data. Keep a production ``key`` secret."""
    return surrogates.replace_entities(table(spark, path, "documents"), key)


def main_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page, without menus, adverts and the like."""
    found = html_text.extract_text(table(spark, path, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
