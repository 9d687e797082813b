"""Reading the catalogue from, and appending to, a relational store over JDBC.

Large tables are read in parallel slices of a numeric key column
(``partitionColumn`` / ``lowerBound`` / ``upperBound`` / ``numPartitions``),
so no single task pulls a whole table. Reads are cast to the declared schemas.
Spark's JDBC writer commits once per partition, so an interrupted append can
leave some partitions written: append to a staging table and move the rows in
one statement on the database side when all-or-nothing matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.catalog import Catalog
from vitrine.sources.schemas import SCHEMAS, TABLES


@dataclass(frozen=True)
class Slices:
    """How to split one table's read: a numeric column and its value range."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_table_jdbc(spark: SparkSession, url: str, name: str, options: dict[str, str],
                    slices: Slices | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in options.items():
        reader = reader.option(key, value)
    if slices is not None:
        reader = (reader.option("partitionColumn", slices.column)
                  .option("lowerBound", str(slices.lower)).option("upperBound", str(slices.upper))
                  .option("numPartitions", str(slices.partitions)))
    df = reader.load()
    found = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(found[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


def load_catalog_jdbc(spark: SparkSession, url: str, options: dict[str, str],
                      slices: dict[str, Slices] | None = None) -> Catalog:
    """Catalogue over the twelve tables of one database (``options``: user, driver...)."""
    slices = slices or {}
    return Catalog(**{name: read_table_jdbc(spark, url, name, options, slices.get(name))
                      for name in TABLES})


def append_jdbc(batch: DataFrame, url: str, name: str, options: dict[str, str]) -> DataFrame:
    """Append ``batch`` to table ``name``, columns matched by name; returns the batch."""
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    writer = rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", name)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
    return rows
