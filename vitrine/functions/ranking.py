"""Orders, top-n and positions.

Two shapes of ranking appear in the shop's lists:

* **top-n per group** (newest products, best sellers): a ``row_number``
  window filtered to ``<= n``. Spark plans a partial ``WindowGroupLimit``
  before the shuffle, so each map task sends at most ``n`` rows per group and
  even a group holding a third of the data stays bounded.
* **full positions** (every card of a collection or scope, in order): a group
  may be huge, so :func:`number_rows` avoids a per-group window. It counts the
  rows of small cells (a price, a range of ids), numbers rows within each cell
  and adds the counts of the cells before it. A hot group is spread over many tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def newest_first() -> tuple[Column, ...]:
    """List order of cards, newest first: id, then discount and sale price
    descending, promoted cards before unpromoted ones."""
    return (F.desc("id"), F.desc("discount"), F.desc("salePrice"), F.desc("promoted"))


def price_order(sort: str | None) -> tuple[Column, ...]:
    """Filter-page order: list price (descending only for exactly 'desc'),
    NULL prices first either way, then the newest-first tie-breaks."""
    price = (F.col("price").desc_nulls_first() if sort == "desc"
             else F.col("price").asc_nulls_first())
    return (price, *newest_first())


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "position") -> DataFrame:
    """Rows at positions 1..n of each group, numbered in ``name``."""
    if n < 0:
        raise ValueError("n must be >= 0")
    w = Window.partitionBy(*_cols(groups)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))


def number_small_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                        name: str = "position") -> DataFrame:
    """Positions within groups whose size has a proven small bound.

    For groups built from a top-n (best sellers and their cards) a plain
    ``row_number`` window is cheapest; use :func:`number_rows` otherwise.
    """
    w = Window.partitionBy(*_cols(groups)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


#: Positions are 32-bit numbers.
MAX_POSITION = 2**31 - 1


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position",
          offset: int = 0) -> DataFrame:
    """Global positions ``offset+1 .. offset+n`` (a bounded ``TakeOrderedAndProject``)."""
    if n < 0 or offset < 0:
        raise ValueError("offset and n must be >= 0")
    head = df.orderBy(*order).limit(min(offset + n, MAX_POSITION))
    w = Window.orderBy(*order)
    numbered = head.withColumn(name, F.row_number().over(w))
    return numbered.where(F.col(name) > F.lit(offset)) if offset else numbered


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                name: str = "position", *, by_price: bool = False, id_bits: int = 16) -> DataFrame:
    """Every row of ``df`` with its 1-based position within its group.

    ``order`` must be a total order within each group: by ``id`` descending first or,
    ``by_price``, by ``price`` and then so. Group columns must not be NULL. A group's
    rows are numbered in cells of 2 ** ``id_bits`` neighbouring ids (of one price),
    after the rows that the cells before hold. The result is lazy, and a filter on
    a group reaches the tables behind ``df``.
    """
    earlier = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = df.withColumn("_block", F.shiftright("id", id_bits))
    outer = list(groups)
    if by_price:  # as a struct, a NULL price equals another
        placed, outer = placed.withColumn("_price", F.struct("price")), [*groups, "_price"]
    cell = [*outer, "_block"]
    counts = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn("_before", earlier(Window.partitionBy(*outer).orderBy(F.desc("_block"))))
    if by_price:
        prices = counts.groupBy(*outer).agg(F.sum("_n").alias("_n")).select("*", "_price.price")
        prices = prices.withColumn("_ahead", earlier(Window.partitionBy(*groups).orderBy(order[0])))
        before = (before.join(prices.select(*outer, "_ahead"), outer)
                  .withColumn("_before", F.col("_before") + F.col("_ahead")))
    within = F.row_number().over(Window.partitionBy(*cell).orderBy(*order))
    return (placed.withColumn("_within", within).join(before.select(*cell, "_before"), cell)
            .select(*df.columns, (F.col("_before") + F.col("_within")).cast("int").alias(name)))


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a frame much smaller than the tables (a top-n, say) once for several uses.

    It is written to the session's checkpoint folder. Only a session on one machine
    can do without that setting and gets a temporary folder.
    """
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_packed(df: DataFrame) -> DataFrame:
    """Compute a frame once for several uses and store it as compressed Parquet.

    For frames that grow with the tables: a checkpoint takes several times the room. The
    files lie in the session's checkpoint folder until that is cleaned.
    """
    path = f"{_checkpoint_folder(df.sparkSession)}/packed-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _checkpoint_folder(spark: SparkSession) -> str | None:
    context = spark.sparkContext
    if context.getCheckpointDir() is None and context.master.startswith("local["):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-"))
    return context.getCheckpointDir()
