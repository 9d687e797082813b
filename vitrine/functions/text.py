"""Name search with the shop's LIKE semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_backslashes(pattern: Column) -> Column:
    """Double every backslash so LIKE treats it as a plain character."""
    return F.regexp_replace(pattern, r"\\", r"\\\\")


def contains_pattern(name: Column, pattern: Column | str) -> Column:
    """``name`` contains ``pattern`` anywhere, case ignored (both sides lower-cased).

    In the pattern ``%`` is any run of characters and ``_`` one character; a
    backslash is literal. A NULL name never matches; an empty pattern matches
    every non-NULL name.
    """
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    wrapped = F.concat(F.lit("%"), literal_backslashes(pat), F.lit("%"))
    return F.coalesce(F.ilike(name, wrapped), F.lit(False))


def name_grams(lowered: Column, k: int) -> Column:
    """Distinct ``k``-character substrings of an already lower-cased name."""
    n = F.length(lowered)
    starts = F.sequence(F.lit(1), F.greatest(n - F.lit(k - 1), F.lit(1)))
    grams = F.transform(starts, lambda i: F.substring(lowered, i, k))
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == F.lit(k)))


# Length of the fragments that names are indexed by.
GRAM = 3


def match_names(names: DataFrame, patterns: DataFrame, blank: DataFrame | None = None) -> DataFrame:
    """Rows of ``names`` joined to every row of ``patterns`` that their ``name`` contains.

    Names are indexed by their fragments of up to three characters. Whatever
    ``pattern`` has between wildcards must occur in a matching name, so each
    pattern meets only the names that hold its rarest fragment. A pattern of
    wildcards alone has no fragment and meets the rows of ``blank`` (default:
    all of ``names``). NULL names and patterns match nothing.
    """
    texts = patterns.where(F.col("pattern").isNotNull()).select("pattern").distinct()
    runs = F.filter(F.split(F.lower("pattern"), "[%_]"), lambda r: r != F.lit(""))
    parts = F.flatten(F.transform(runs, lambda r: F.when(
        F.length(r) >= F.lit(GRAM), name_grams(r, GRAM)).otherwise(F.array(r))))
    wanted = texts.select("pattern", F.explode_outer(parts).alias("_gram")).distinct()
    grams = F.concat(*[name_grams(F.lower("name"), k) for k in range(1, GRAM + 1)])
    named = names.where(F.col("name").isNotNull())
    index = (named.select("*", F.explode(grams).alias("_gram"))
             .join(wanted.select("_gram").distinct(), "_gram", "left_semi"))
    counts = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_names"))
    rarest = (wanted.where(F.col("_gram").isNotNull()).join(counts, "_gram", "left")
              .groupBy("pattern")
              .agg(F.min(F.struct(F.coalesce("_names", F.lit(0)).alias("_n"), "_gram")).alias("_r"))
              .select("pattern", F.col("_r._gram").alias("_gram")))
    wild = wanted.where(F.col("_gram").isNull()).select("pattern", F.lit("").alias("_gram"))
    others = (named if blank is None else blank).withColumn("_gram", F.lit(""))
    found = index.select(*others.columns).unionByName(others).join(rarest.unionByName(wild), "_gram")
    return found.where(contains_pattern(F.col("name"), F.col("pattern"))).drop("_gram")
