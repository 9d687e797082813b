"""Shards that follow a Hilbert curve through several metadata columns.

Each column is quantised into ranges of about equal row counts. The cells of the
grid are put in the order of a Hilbert curve, which keeps neighbours together, and
the curve is cut into shards of equal bytes. A file of a shard then spans a small
range of every column at once, so a filter on any of them skips most files.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import keyed, row_key, stored

_GROUP_ROWS = 20_000  # rows that one window sorts


def hilbert_index(axes: Column, dims: int, bits: int) -> Column:
    """The place on the Hilbert curve of a point, an array of ``dims`` coordinates of ``bits`` bits.

    From the highest bit down, each coordinate either mirrors the lower bits of the
    first one or swaps them with its own; a Gray code then orders the corners.
    """
    levels = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]).cast("array<int>")
    places = F.array(*[F.lit(i) for i in range(dims)])

    def turn(point: Column, step: Column) -> Column:
        level, i = step["level"], step["i"]
        low = level - 1
        first, own = point[0], F.get(point, i)
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        hit = own.bitwiseAND(level) != 0
        new_first = F.when(hit, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))
        new_own = F.when(hit, own).otherwise(own.bitwiseXOR(swap))
        return F.transform(point, lambda x, j: F.when(j == 0, new_first).when(j == i, new_own).otherwise(x))

    steps = F.flatten(F.transform(levels, lambda q: F.transform(
        places, lambda i: F.struct(q.alias("level"), i.alias("i")))))
    turned = F.aggregate(steps, axes, turn)
    empty = F.array().cast("array<int>")
    gray = F.aggregate(turned, empty, lambda done, x: F.concat(done, F.array(
        F.when(F.size(done) == 0, x).otherwise(x.bitwiseXOR(F.element_at(done, -1))))))
    flips = lambda last: F.aggregate(levels, F.lit(0), lambda t, q: F.when(
        last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
    curve = F.transform(gray, lambda x: x.bitwiseXOR(flips(F.element_at(gray, -1))))
    planes = F.array(*[F.lit(1 << b) for b in range(bits - 1, -1, -1)]).cast("array<int>")
    return F.aggregate(planes, F.lit(0).cast("long"), lambda index, q: F.aggregate(
        curve, index, lambda n, x: n * 2 + F.when(x.bitwiseAND(q) != 0, 1).otherwise(0)))


def _text_edges(texts: DataFrame, ranges: int) -> list[str]:
    """Values that cut a column of texts into ``ranges`` of about equal row counts, by whole values.

    Distinct values are counted and put in order over many tasks; each task's values
    follow the rows of the tasks before.
    """
    counts = texts.toDF("value").where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("n"))
    ordered = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    parts = ordered.groupBy("part").agg(F.sum("n").alias("m")).select(
        "part", F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("before"), F.sum("m").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = ordered.join(F.broadcast(parts), "part").select("value", (upto / F.col("total")).alias("upto"))
    return list(placed.agg(*[F.min(F.when(F.col("upto") >= k / ranges, F.col("value"))).alias(f"e{k}")
                             for k in range(1, ranges)]).first())


def _cells(docs: DataFrame, columns: tuple[str, ...], bits: int) -> Column:
    """The grid cell of a row: for each column, which of 2 ** ``bits`` ranges of about equal row counts holds it."""
    ranges = 1 << bits
    texts = [c for c in columns if docs.schema[c].dataType.simpleString() == "string"]
    numbers = [c for c in columns if c not in texts]
    steps = [k / ranges for k in range(1, ranges)]
    edges = {c: _text_edges(docs.select(c), ranges) for c in texts}
    if numbers:
        found = docs.agg(*[F.percentile_approx(F.col(c).cast("double"), steps, 10_000) for c in numbers]).first()
        edges |= {c: e or [] for c, e in zip(numbers, found)}

    def bucket(column: str) -> Column:
        value = F.col(column) if column in texts else F.col(column).cast("double")
        # a value that fills several ranges leaves as many free, so that few values still span the axis
        below = [F.when(value > F.lit(e), n).otherwise(0) for e, n in Counter(edges[column]).items() if e is not None]
        return sum(below, F.lit(0)).cast("int")

    return F.array(*[bucket(c) for c in columns])


def hilbert_shards(docs: DataFrame, shards: int = 8, columns: tuple[str, ...] = ("lang", "source", "n_chars"),
                   bits: int = 4) -> DataFrame:
    """Every document's shard and its slot there, in curve order.

    ``docs`` has ``doc_id``, ``text`` and ``columns``; others are ignored. A row's
    size is its text's UTF-8 bytes (null: none) plus 1. The shards' bytes differ by
    about one document. Nulls of a column share its lowest range. Rows of one cell
    are ordered by a hash of key and text, so repeated rows lie side by side. No
    documents give no rows.
    """
    rows = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        row_key("doc_id", "text").alias("_key"), _cells(docs, columns, bits).alias("_cell")))
    total = Window.partitionBy()  # over at most 2 ** (bits * columns) cells
    along = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("_cell").agg(F.count("*").alias("_n"), F.sum("size").alias("_bytes"))
             .withColumn("_at", hilbert_index(F.col("_cell"), len(columns), bits))
             .select("_cell", "_at", (F.col("_n") / _GROUP_ROWS).cast("long").alias("_groups"),
                     F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_rows_before"),
                     F.coalesce(F.sum("_bytes").over(along), F.lit(0)).alias("_bytes_before"),
                     F.sum("_bytes").over(total).alias("_total")))
    placed = rows.join(F.broadcast(cells), "_cell").withColumn(
        "_group", F.pmod(F.col("_key"), F.col("_groups") + 1))
    groups = placed.groupBy("_at", "_group").agg(F.count("*").alias("_n"), F.sum("size").alias("_bytes"))
    earlier = Window.partitionBy("_at").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(F.col("_at").alias("_a"), F.col("_group").alias("_g"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
                           F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_b0"))
    own = Window.partitionBy("_at", "_group").orderBy("_key", "doc_id")
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    counted = placed.select("*", (F.row_number().over(own) - 1).alias("_nth"),
                            (F.sum("size").over(upto) - F.col("size")).alias("_bytes_in"))
    begins = F.col("_bytes_before") + F.col("_b0") + F.col("_bytes_in")
    ranked = stored(counted.join(groups, (F.col("_at") == F.col("_a")) & (F.col("_group") == F.col("_g"))).select(
        "doc_id", "size", "text_crc32", F.floor(begins * shards / F.col("_total")).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_n0") + F.col("_nth")).alias("_rank")))
    firsts = ranked.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return ranked.join(F.broadcast(firsts), "shard").select(  # a row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def write_along_curve(docs: DataFrame, path: str, columns: tuple[str, ...] = ("lang", "source", "n_chars"),
                      files: int = 64, bits: int = 4) -> None:
    """Write whole documents to ``path`` in about ``files`` Parquet files, each a run of the curve.

    A list of the files with the least and greatest value of each column is written beside them, for
    :func:`read_range`. Rows of one cell are spread by their key and text, so a common
    value may fill several files.
    """
    at = hilbert_index(_cells(docs, columns, bits), len(columns), bits)
    placed = keyed(docs, "doc_id", "text").select("row", "key", *[F.col(f"row.`{c}`") for c in columns]).withColumn("at", at)
    (placed.repartitionByRange(files, "at", "key").sortWithinPartitions("at", "key").select("row.*").write.parquet(f"{path}/documents"))
    written = docs.sparkSession.read.parquet(f"{path}/documents")
    bounds = [f(c).alias(f"{name}_{i}") for i, c in enumerate(columns) for name, f in (("least", F.min), ("most", F.max))]
    written.groupBy(F.col("_metadata.file_path").alias("file")).agg(*bounds).write.parquet(f"{path}/ranges")


def read_range(spark: SparkSession, path: str, columns: tuple[str, ...] = ("lang", "source", "n_chars"), **bounds: tuple) -> DataFrame:
    """Documents of :func:`write_along_curve` whose named columns lie between two values, both included.

    ``columns`` are those they were written by. Only files whose values can meet all bounds are opened.
    """
    files, wanted = spark.read.parquet(f"{path}/ranges"), F.lit(True)
    for column, (low, high) in bounds.items():
        i = columns.index(column)
        files = files.where((F.col(f"most_{i}") >= F.lit(low)) & (F.col(f"least_{i}") <= F.lit(high)))
        wanted = wanted & F.col(column).between(low, high)
    paths = [r["file"] for r in files.select("file").collect()]
    whole = spark.read.parquet(f"{path}/documents")
    return (spark.read.schema(whole.schema).parquet(*paths) if paths else whole.limit(0)).where(wanted)
