"""The catalogue: the twelve shop tables as lazy DataFrames."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.batches import read_batches
from vitrine.sources.schemas import LOG_SCHEMAS, SCHEMAS, TABLES


@dataclass(frozen=True)
class Catalog:
    """Catalogue and order tables of one shop.

    Dimension tables (category, color, salespromotion, collections) stay a
    fixed size as the shop grows; the others grow with it.
    """

    category: DataFrame
    color: DataFrame
    salespromotion: DataFrame
    collections: DataFrame
    product: DataFrame
    variation: DataFrame
    size_stock: DataFrame
    variant_image: DataFrame
    productsales: DataFrame
    productcollection: DataFrame
    receipt: DataFrame
    detailreceipt: DataFrame
    # Optional: the order lines stamped with their receipt's time and stored by
    # order day (see ``vitrine.sources.order_lines``). When present, jobs
    # bounded in time read only the days they need and skip the line-receipt
    # join.
    timed_lines: DataFrame | None = None
    # Optional: per-product stock (id, qty, color) written by
    # ``vitrine.operators.cards.write_product_stock`` from the same tables;
    # listings without colour or size filters read it instead of summing the
    # stock rows again.
    product_stock: DataFrame | None = None
    # Whether the order tables lie in buckets by receipt; they are then joined as they lie.
    bucketed: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.product.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> Catalog:
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(frames)
        return Catalog(**values)

    def latest_order_time(self) -> dt.datetime | None:
        """Time of the latest order, the clock of a replayed order history.

        One aggregate over a single column of ``receipt``.
        """
        row = self.receipt.agg(F.max("timeOrder").alias("t")).first()
        return row["t"] if row else None


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table or log, appended batches included, with its declared schema (no inference pass)."""
    return read_batches(spark, table_path(root, name), (SCHEMAS | LOG_SCHEMAS)[name])


def load_catalog(spark: SparkSession, root: str, timed_lines_dir: str | None = None,
                 stock_dir: str | None = None) -> Catalog:
    """Catalogue whose tables are ``<root>/<table>.parquet``.

    Nothing is read until an operator runs; each operator then scans only the
    columns and row groups it needs. ``timed_lines_dir`` names a folder written
    by ``write_order_lines_by_day`` and ``stock_dir`` one written by
    ``write_product_stock``, both for the same tables.
    """
    timed = stock = None
    if timed_lines_dir is not None:
        from vitrine.sources.order_lines import read_order_lines_by_day
        timed = read_order_lines_by_day(spark, timed_lines_dir)
    if stock_dir is not None:
        stock = spark.read.schema("id bigint, color bigint, qty bigint").parquet(stock_dir)
    return Catalog(**{name: read_table(spark, root, name) for name in TABLES}, timed_lines=timed,
                   product_stock=stock)


def catalog_from_views(spark: SparkSession, prefix: str = "") -> Catalog:
    """Catalogue over tables or views already registered in the session."""
    return Catalog(**{name: spark.table(prefix + name) for name in TABLES})


def register_catalog(cat: Catalog, prefix: str = "") -> None:
    """Register every table of ``cat`` as a temporary view ``<prefix><table>``."""
    for name in TABLES:
        cat.table(name).createOrReplaceTempView(prefix + name)


def query_catalog(spark: SparkSession, root: str, sql: str, prefix: str = "") -> DataFrame:
    """Run a free-form Spark SQL query over the catalogue stored at ``root``.

    The tables are registered as views under their own names (with
    ``prefix``), so any query the shop's store would answer runs here, and
    Catalyst prunes and pushes it down like any other plan.
    """
    register_catalog(load_catalog(spark, root), prefix)
    return spark.sql(sql)
