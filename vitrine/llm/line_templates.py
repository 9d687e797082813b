"""Removal of recurring lines by a tree of line templates.

Lines that programs write differ in a few fields: a date, a name, a count. The tree
has a fixed depth: a line goes to the leaf of its token count and leading tokens.
A leaf holds any number of templates: of each line, the tokens that most lines of the
leaf have at their positions are constant and the rest are fields, and lines with the
same constants follow one template. How many other lines the leaf has does not matter.
Templates that recur across documents are dropped, but for the document where each
is met first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import row_key, stored


def _masked(line: Column) -> Column:
    return F.regexp_replace(F.trim(line), "[0-9]+", "0")


def line_groups(docs: DataFrame, min_tokens: int, lead: int, constant: float) -> DataFrame:
    """``key``, ``doc_id``, ``line`` number, ``n`` tokens and ``template`` of the lines of ``min_tokens`` or more."""
    lines = docs.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.withColumn("words", _masked(F.col("words")))
    n = F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1
    lines = lines.withColumn("n", n).where(F.col("n") >= min_tokens).select(
        "key", "doc_id", "line", "n", "words", F.xxhash64("words").alias("hash"),
        F.xxhash64("n", F.substring_index("words", " ", lead)).alias("leaf"))
    placed = stored(lines.drop("words"))

    variants = placed.groupBy("leaf", "hash").agg(F.lit(1).alias("one"))
    mixed = variants.groupBy("leaf").agg(F.count("*").alias("variants")).where("variants > 1")
    texts = lines.join(mixed, "leaf").groupBy("leaf", "hash", "n").agg(F.first("words").alias("words"))
    # the lines of a leaf agree in the leading tokens
    tokens = stored(texts.select("leaf", "hash", "n", F.posexplode(F.split("words", " ")).alias("at", "token"))
                    .where(F.col("at") >= lead).select("leaf", "hash", "n", F.xxhash64("leaf", "at", "token").alias("place")))
    times = tokens.groupBy("place").agg(F.count("*").alias("times")).where("times > 1")
    constants = F.greatest(F.ceil(F.col("n") * constant).cast("int") - lead, F.lit(1))
    ranked = F.sort_array(F.collect_list(F.struct("times", "place")), asc=False)["place"]
    follow = (tokens.join(times, "place").groupBy("leaf", "hash", "n").agg(ranked.alias("ranked"))
              .where(F.size("ranked") >= constants)
              .select("hash", F.xxhash64("leaf", F.sort_array(F.slice("ranked", F.lit(1), constants))).alias("shared")))
    return placed.join(follow, "hash", "left").select(
        "key", "doc_id", "line", "n", F.coalesce("shared", "hash").alias("template"))


def recurring_lines(docs: DataFrame, min_documents: int = 3, min_tokens: int = 5, lead: int = 3,
                    constant: float = 0.7, long_line: int = 50) -> DataFrame:
    """``key`` and the ``dropped`` line numbers of documents with recurring lines.

    A template recurs if ``min_documents`` documents or more have it; of more than
    ``long_line`` tokens, which do not meet by chance, two are enough. The one with the
    smallest ``doc_id`` keeps its lines.
    """
    lines = stored(line_groups(docs, min_tokens, lead, constant))
    documents = lines.groupBy("template", "key").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("tokens"))
    enough = F.when(F.col("tokens") > long_line, min(2, min_documents)).otherwise(min_documents)
    recurring = (documents.groupBy("template")
                 .agg(F.count("*").alias("n"), F.max("tokens").alias("tokens"), F.min(F.struct("doc_id", "key")).alias("first"))
                 .where(F.col("n") >= enough).select("template", F.col("first.key").alias("keeper")))
    return (lines.join(recurring, "template").where("key != keeper")
            .groupBy("key").agg(F.collect_set("line").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with recurring lines cut out of ``text``, and ``n_dropped``, how many each lost.

    ``docs`` has ``doc_id`` and ``text``; other columns stay as they are. Lines of
    fewer than ``min_tokens`` tokens, and null and empty texts, stay. Repeated rows
    are one document and stay alike. See :func:`recurring_lines` for the limits.
    """
    keyed = docs.select(row_key("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    found = recurring_lines(keyed.select("key", "row.doc_id", "row.text"), **limits)
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(
        F.split("row.text", "\n"), lambda x, i: ~F.array_contains(F.col("dropped"), i)), "\n"))
    return keyed.join(found, "key", "left").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
