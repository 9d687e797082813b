"""Passages of benchmark items in documents, by a stored positional inverted index.

The index holds every word of the documents with its positions; each part of it lists
the postings of one word together. It can be written once and asked for any number of benchmarks.

For every window of a benchmark item, the index is asked for the postings of the
window's rarest word. Less an offset, a posting is the place where the item would begin
in the document. The lists of the next rarest words, moved by their own offsets, are
intersected with these places, and only what is left meets all words of the item. Runs
of a window's length or more are exact occurrences.

Passages with changed, moved or inserted words are found by proximity: most words of
a part of the item, in any order, within a short stretch of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import keyed, row_key, small, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and any other characters beyond ASCII, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def postings(docs: DataFrame) -> DataFrame:
    """``key``, ``at`` and ``word`` of every word of ``docs`` (``key``, ``text``).

    Each part lists the postings of one word together. They are ordered by the word's hash, as
    Spark sorts numbers in half the time of texts.
    """
    return (docs.select("key", F.posexplode(words_of(F.col("text"))).alias("at", "word"))
            .sortWithinPartitions(F.xxhash64("word")))


def write_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) to the new ``folder`` and return it, for
    :func:`contamination` and :func:`drop_contaminated`."""
    index = postings(docs.select(row_key("doc_id", "text").alias("key"), "text"))
    index.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(index.schema).parquet(folder)


def passages(docs: DataFrame, benchmark: DataFrame, width: int = 13, index: DataFrame | None = None,
             rare: int = 3) -> DataFrame:
    """``key``, ``item``, ``start`` (where the item's first word would be) and ``at``: a row for each
    document word inside an occurrence of ``width`` words in a row of an item.

    ``docs`` has ``key`` and ``text``, ``benchmark`` ``item`` and ``text``. An item of fewer
    words counts as a whole. ``index`` holds the :func:`postings` of ``docs``; without it they are
    stored first. The lists of the ``rare`` rarest words of each window are intersected
    before the others; the result does not depend on their number.
    """
    index = stored(postings(docs)) if index is None else index
    items = stored(benchmark.select("item", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
                   .select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")))
    counts = index.join(items.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("times"))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, width - 1)
    ranked = F.array_sort(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "word")).over(ahead))
    probes = stored(items.join(counts, "word", "left").select("item", "n", "at", F.slice(ranked, 1, rare).alias("rarest"))
                    .where(F.col("at") <= F.greatest(F.col("n") - width, F.lit(0))).where(F.col("rarest")[0]["times"] > 0)
                    .select("item", F.col("rarest")[0]["word"].alias("word"), F.col("rarest")[0]["at"].alias("offset"),
                            F.slice("rarest", 2, rare).alias("others")).distinct())
    begun = (index.join(probes, "word").select("key", "item", (F.col("at") - F.col("offset")).alias("start"), "others"))
    others = probes.select(F.explode("others.word").alias("word")).distinct()
    wanted = begun.withColumn("other", F.explode_outer("others")).select(
        "key", "item", "start", "others", F.col("other.word").alias("word"), (F.col("start") + F.col("other.at")).alias("at"))
    held = wanted.where("word IS NOT NULL").join(index.join(others, "word", "left_semi"), ["key", "at", "word"], "left_semi")
    whole = (held.distinct().groupBy("key", "item", "start", "others").agg(F.count("*").alias("n"))
             .where(F.col("n") == F.size("others")))
    places = stored(whole.select("key", "item", "start").union(
        wanted.where("word IS NULL").select("key", "item", "start")).distinct())
    near = index.join(small(places.select("key").distinct()), "key", "left_semi")
    moved = places.join(items, "item").select("key", "item", "start", "n", "word", (F.col("start") + F.col("at")).alias("at"))
    matched = moved.join(near, ["key", "at", "word"], "left_semi")
    place = Window.partitionBy("key", "item", "start")
    runs = matched.withColumn("run", F.col("at") - F.row_number().over(place.orderBy("at")))
    length = F.count("*").over(Window.partitionBy("key", "item", "start", "run"))
    return (runs.withColumn("length", length).where(F.col("length") >= F.least(F.lit(width), F.col("n")))
            .select("key", "item", "start", "at"))


def near_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 80,
                  stretch_percent: int = 125, index: DataFrame | None = None) -> DataFrame:
    """``key``, ``item``, ``start`` and ``end``: the first and last word of each stretch of a
    document that has at least ``percent`` of the distinct words of a part of an item.

    ``docs``, ``benchmark`` and ``index`` are as for :func:`passages`. Parts have ``2 * width`` words and
    begin every ``width`` words; a shorter item is one part. A stretch is at most
    ``stretch_percent`` of its part's length. Stretches may overlap.
    """
    index = stored(postings(docs)) if index is None else index
    n = F.size("words")
    begins = F.sequence(F.lit(0), F.greatest(n - width - 1, F.lit(0)), F.lit(width))
    parts = (benchmark.select("item", words_of(F.col("text")).alias("words")).where(n > 0)
             .select("item", F.posexplode(F.transform(begins, lambda b: F.slice("words", b + 1, 2 * width))).alias("part", "words"))
             .select("item", "part", F.ceil(n * stretch_percent / 100).alias("span"), F.array_distinct("words").alias("words")))
    parts = stored(parts.select("item", "part", "span", n.alias("n"), F.ceil(n * percent / 100).alias("need"),
                                F.explode("words").alias("word")))
    counts = index.join(parts.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("times"))
    # a stretch that lacks all of these has too few of the others
    rank = F.row_number().over(Window.partitionBy("item", "part").orderBy(F.coalesce("times", F.lit(0)), "word"))
    rare = (parts.join(counts, "word", "left").withColumn("rank", rank)
            .where(F.col("rank") <= F.col("n") - F.col("need") + 1).select("item", "part", "word"))
    likely = stored(index.join(rare, "word").select("key", "item", "part").distinct())
    near = index.join(small(likely.select("key").distinct()), "key", "left_semi")
    # positions in millionths of the part's span, so that one frame fits every part
    stretch = (Window.partitionBy("key", "item", "part").orderBy(F.expr("at * 1000000L div span"))
               .rangeBetween(-999_998, 0))
    return (likely.join(parts, ["item", "part"]).join(near, ["key", "word"])
            .withColumn("held", F.size(F.collect_set("word").over(stretch))).withColumn("start", F.min("at").over(stretch))
            .where(F.col("held") >= F.col("need")).select("key", "item", "start", F.col("at").alias("end")).distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5,
                  index: DataFrame | None = None) -> DataFrame:
    """Per document, its words, those inside benchmark passages, and the ``items`` they come from.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns
    are ignored. ``contaminated`` documents have at least ``percent`` of their words in
    passages. ``index`` is what :func:`write_index` returned for ``docs``; without it, one
    is stored for this call. Null texts have no words. Repeated documents are all returned; repeated
    items count once, and of items without an id only the words count. Without
    items, nothing is contaminated.
    """
    own = docs.select(row_key("doc_id", "text").alias("key"), "doc_id", "text")
    named = benchmark.select(F.struct(F.col("item_id").cast("string").alias("id"), F.xxhash64("text").alias("text_hash"))
                             .alias("item"), "text").dropDuplicates(["item"])
    hits = passages(own.select("key", "text"), named, width, index)
    found = (hits.groupBy("key", "at").agg(F.collect_set("item.id").alias("ids"))
             .groupBy("key").agg(F.count("*").alias("hit"), F.array_sort(F.array_distinct(F.flatten(
                 F.collect_set("ids")))).alias("items")))
    n_words, n_hit = F.size(words_of(F.col("text"))).cast("long"), F.coalesce("hit", F.lit(0))
    return own.select("key", "doc_id", n_words.alias("n_words")).join(found, "key", "left").select(
        "key", "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without contaminated documents."""
    bad = stored(contamination(docs, benchmark, **limits).where("contaminated").select("key"))
    return keyed(docs, "doc_id", "text").join(small(bad), "key", "left_anti").select("row.*")
