"""Promotion activity and sale prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.clock import instant

SALE_PRICE_TYPE = "decimal(16,4)"


def is_running(as_of, start: str = "timeStart", end: str = "timeEnd") -> Column:
    """Filter: the promotion window holds ``as_of``, both ends inclusive.

    NULL bounds give NULL, which a filter drops; the two plain comparisons
    reach the Parquet scan as pushed filters.
    """
    at = instant(as_of)
    return (F.col(start) <= at) & (F.col(end) >= at)


def running_promotions(salespromotion: DataFrame, as_of) -> DataFrame:
    """Promotions active at ``as_of`` (visibility ignored): id and discount."""
    return (salespromotion.where(is_running(as_of))
            .select(F.col("id").alias("salesId"), "discount"))


def sale_price(discount: Column, price: Column) -> Column:
    """``(100 - discount) x price / 100`` exactly, or 0 when either is NULL.

    Multiplying by 0.01 keeps the arithmetic in decimals, so the result is
    exact for whole-percent discounts.
    """
    raw = (F.lit(100) - discount).cast("decimal(12,0)") * price * F.lit(0.01).cast("decimal(3,2)")
    return F.when(discount.isNotNull() & price.isNotNull(), raw).otherwise(F.lit(0)) \
        .cast(SALE_PRICE_TYPE)


def sale_price_or_null(discount: Column, price: Column) -> Column:
    """Like :func:`sale_price` but NULL instead of 0 when either input is NULL."""
    raw = (F.lit(100) - discount).cast("decimal(12,0)") * price * F.lit(0.01).cast("decimal(3,2)")
    return raw.cast(SALE_PRICE_TYPE)
