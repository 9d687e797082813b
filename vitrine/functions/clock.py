"""Instants and intervals as Column literals.

Order and promotion times are wall-clock values without a zone, so every
instant is built as a TIMESTAMP_NTZ literal: the session time zone can never
shift a bound, and the literal keeps the column's type so comparisons reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week() -> Column:
    """Exactly seven days, as a day-time interval."""
    return F.expr("INTERVAL 7 DAYS")


def instant(value: dt.datetime | dt.date | str | Column) -> Column:
    """``value`` as a TIMESTAMP_NTZ column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def week_before(as_of) -> Column:
    """``as_of`` minus exactly seven days, time of day kept."""
    return instant(as_of) - week()
