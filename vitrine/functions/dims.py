"""Dimension tables: categories, colours, promotions and collections.

Their size is fixed however large the catalogue grows (a few hundred rows),
so a frame derived from one of them is broadcast wherever it meets a large
table. Their join keys can be hot on the large side (one promotion linked to
a third of all products, one colour on most variants), and a broadcast join
never sends a hot key's rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(df: DataFrame) -> DataFrame:
    """``df`` (derived from a fixed-size dimension table) marked for broadcast."""
    return F.broadcast(df)
