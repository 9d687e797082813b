"""Published product documents, kept up to date by writing only what changed.

The published documents are a folder of batches. Each batch holds the documents that
were new or changed at its time and a mark for each product that was gone, and shows
whole or not at all (see ``sources.batches``). A product's document is the one in the
latest batch that has the product. Next to each document stands a digest of it, so a
refresh compares digests and reads no stored text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from vitrine.operators.documents import product_details
from vitrine.sources.batches import exists, publish, read_batches
from vitrine.sources.catalog import Catalog


def _stored_schema(documents: StructType) -> StructType:
    return (StructType(list(documents.fields)).add("change", StringType()).add("digest", StringType())
            .add("batch", LongType()))


def _stored(spark: SparkSession, path: str, documents: StructType) -> DataFrame:
    schema = _stored_schema(documents)
    return read_batches(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)


def _with_digest(documents: DataFrame) -> DataFrame:
    """``documents`` with the SHA-256 of all their fields, NULL ones included."""
    text = F.to_json(F.struct(*documents.columns), {"ignoreNullFields": "false"})
    return documents.withColumn("digest", F.sha2(text, 256))


def refresh_documents(documents: DataFrame, path: str) -> DataFrame:
    """Bring the documents published at ``path`` to the state of ``documents``, one row per ``id``.

    Writes and returns one row per document that is new, differs in any field, nested
    lists included, or no longer exists: ``change`` is 'new', 'changed' or 'removed', and all
    other fields of a removed one are NULL. The first call finds nothing published and
    writes every document. Assumes a single writer.
    """
    spark = documents.sparkSession
    stored = _stored(spark, path, documents.schema)
    latest = stored.agg(F.max("batch")).first()[0]
    known = (stored.groupBy("id").agg(F.max_by(F.struct("digest", "change"), "batch").alias("last"))
             .where(F.col("last.change") != "removed").select("id", F.col("last.digest").alias("published")))
    change = (F.when(F.col("published").isNull(), "new").when(F.col("digest").isNull(), "removed")
              .otherwise("changed"))
    changed = (_with_digest(documents).join(known, "id", "full")
               .where(~F.col("digest").eqNullSafe(F.col("published")))
               .select(*documents.columns, change.alias("change"), "digest",
                       F.lit(0 if latest is None else latest + 1).cast("bigint").alias("batch")))
    written = publish(changed, path)
    return written.select("id", "change", *[c for c in documents.columns if c != "id"])


def published_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of ``schema`` published at ``path``, one row per product.

    When the batches of changes have grown beyond the documents themselves, publish
    these into a new folder and go on from there.
    """
    stored = _stored(spark, path, schema)
    latest = stored.groupBy("id").agg(F.max("batch").alias("batch"))
    return stored.where(F.col("change") != "removed").join(latest, ["id", "batch"]).select(*schema.names)


def refresh_product_details(cat: Catalog, as_of, path: str) -> DataFrame:
    """Bring the detail documents published at ``path`` up to date with the catalogue at ``as_of``."""
    return refresh_documents(product_details(cat, as_of), path)
