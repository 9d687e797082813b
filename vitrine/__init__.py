"""Retail catalogue analytics on Spark.

Every public operator takes DataFrames (usually through a :class:`Catalog`)
and returns a lazy DataFrame built from built-in Spark expressions, so one job
covers a whole catalogue and Catalyst can prune, push down and re-plan it.
"""

from vitrine.sources.catalog import Catalog, load_catalog

__all__ = ["Catalog", "load_catalog"]
