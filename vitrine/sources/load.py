"""Validated loading of the catalogue.

Each stored table must carry every declared column with the declared type
(names match case-insensitively); otherwise loading stops with
:class:`SchemaMismatch`. Rows are kept exactly as stored, except in tables
keyed by ``id``: a NULL id, or an id found on more than one row, rejects every
row carrying it. Rejected rows go to a quarantine folder with the reason, and
the kept rows are registered as views under the table names.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.catalog import Catalog, table_path
from vitrine.sources.schemas import ID_KEYED, SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    path = table_path(root, name)
    try:
        stored = spark.read.parquet(path).schema
    except Exception as exc:
        raise SchemaMismatch(f"{name}: cannot read {path}: {exc}") from exc
    found = {f.name.lower(): f.dataType for f in stored.fields}
    for field in SCHEMAS[name].fields:
        kind = found.get(field.name.lower())
        if kind is None:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if kind != field.dataType:
            raise SchemaMismatch(f"{name}.{field.name}: stored as {kind.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")


def tag_rejects(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``reject_reason``: 'null_id', 'duplicate_id' or NULL (kept)."""
    if name not in ID_KEYED:
        return df.withColumn("reject_reason", F.lit(None).cast("string"))
    repeated = (df.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("id", F.lit(True).alias("_dup")))
    return (df.join(repeated, "id", "left")
            .withColumn("reject_reason",
                        F.when(F.col("id").isNull(), F.lit("null_id"))
                        .when(F.col("_dup"), F.lit("duplicate_id")))
            .select(*df.columns, "reject_reason"))


def catalogue_load(spark: SparkSession, root: str, quarantine_dir: str,
                   kept_dir: str | None = None, view_prefix: str = "") -> DataFrame:
    """Load and validate the twelve tables; report rows read, kept and rejected.

    Rejected rows are written to ``quarantine_dir/<table>`` with their
    reason. Kept rows are registered as ``<view_prefix><table>`` views, over
    ``kept_dir/<table>`` when given (written once), else over the stored
    files.
    """
    for name in TABLES:
        check_schema(spark, root, name)
    reports = []
    for name in TABLES:
        stored = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
        tagged = tag_rejects(stored, name)
        (tagged.where(F.col("reject_reason").isNotNull())
         .write.mode("overwrite").parquet(os.path.join(quarantine_dir, name)))
        kept = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
        if kept_dir is not None:
            kept.write.mode("overwrite").parquet(os.path.join(kept_dir, name))
            kept = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(kept_dir, name))
        kept.createOrReplaceTempView(view_prefix + name)
        reports.append(tagged.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("rows_read"),
            F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("rows_kept"),
            F.count_if(F.col("reject_reason").isNotNull()).cast("bigint")
            .alias("rows_rejected")))
    return reduce(DataFrame.unionByName, reports)


def kept_catalog(spark: SparkSession, view_prefix: str = "") -> Catalog:
    """The catalogue over the views :func:`catalogue_load` registered."""
    return Catalog(**{name: spark.table(view_prefix + name) for name in TABLES})
