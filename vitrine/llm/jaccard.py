"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

1. Counting: a shingle that no other document has cannot help a pair. A document
   can only have a partner if enough of its shingles are shared; most have none
   and leave here. For this, hashed shingles travel as packed arrays.
2. Families: what remains, one text of each set of equal ones, is ordered from the
   rarest shingle on. Two similar sets share one of the first few, so the families
   that these form hold every possible pair.
3. Linking: within a family, sets are put in order of size and probed through an
   index of their shingles. A probe skips the part of every index list whose sizes
   cannot match. Sets of the largest group found so far are not probed: every set
   outside it is, and finds its links to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.tables import keyed, row_key, small, stored
from vitrine.llm.words import gather, slices, split_words

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F], np.uint64)
#: Counters per range of hashes, less one. Unequal shingles that share a counter only
#: keep a document in for the exact steps.
_SLOTS = np.uint32((1 << 25) - 1)
_DOC = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("size", "<i8"), ("same", "S16"), ("shared", "<i8")])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles, and where each text's begin."""
    words, bounds = split_words(texts, lower=True)
    named = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64,
                        len(words.dictionary))
    own = named[np.asarray(words.indices)] if len(words) else named
    padded = np.concatenate((own, np.zeros(width, np.uint64)))
    mixed = np.zeros(len(own), np.uint64)
    for k in range(width):
        mixed += padded[k:k + len(own)] * (_ODD[k % 5] + np.uint64(2 * (k // 5)))
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(mixed[a:b - width + 1]))
        else:  # the whole text as one shingle
            sets.append(np.array([xxhash.xxh64_intdigest(own[a:b].tobytes())][:b - a], np.uint64))
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else own[:0], ends


def _shared_counts(docs: DataFrame, width: int, range_size: int) -> DataFrame:
    """``key``, ``doc_id``, ``size``, ``same`` (digest of the set) and ``shared``, the number
    of its shingles that another document has too, for every document."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = int(total // (6 * range_size)) + 1  # a word takes about six bytes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block of texts and range of hashes: the hashes of one text each, how many
        of them each text has, and the hashes that several texts of the block share."""
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            hashes, ends = shingle_sets(batch.column("text"), width)
            sizes = np.diff(ends)
            doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            order = np.argsort(hashes)
            ranked = hashes[order]
            new = np.concatenate(([True], ranked[1:] != ranked[:-1]))[:len(ranked)]
            alone = new & np.concatenate((new[1:], [True]))[:len(ranked)]
            about = np.zeros(len(sizes), _DOC)
            about["key"], about["size"] = np.asarray(batch.column("key")), sizes
            about["doc_id"] = np.asarray(batch.column("doc_id").fill_null(np.iinfo(np.int64).min))
            about["same"] = [xxhash.xxh3_128_digest(hashes[a:b].tobytes()).replace(b"\0", b"\1")
                             for a, b in zip(ends, ends[1:])]
            about["shared"] = sizes - np.bincount(doc[order[alone]], minlength=len(sizes))
            cuts = np.searchsorted(ranked, np.array(
                [(r << 64) // ranges for r in range(1, ranges)], np.uint64)) if ranges > 1 else []
            rows = []
            for r, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ranked)])):
                one = alone[a:b]
                own = doc[order[a:b][one]]
                by_doc = np.argsort(own, kind="stable")
                many = ranked[a:b][new[a:b] & ~one]
                if r and not len(own) and not len(many):
                    continue
                held, counts = np.unique(own, return_counts=True)
                rows.append({"range": r, "block": block, "one": _low(ranked[a:b][one][by_doc]),
                             "docs": held.astype("<u4").tobytes(), "counts": counts.astype("<u4").tobytes(),
                             "many": _low(many), "about": about.tobytes() if r == 0 else None})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("range", pa.int32()), ("block", pa.int64()), ("one", pa.binary()), ("docs", pa.binary()),
                ("counts", pa.binary()), ("many", pa.binary()), ("about", pa.binary())]))
            block += 1

    def count(rows: pa.Table) -> pa.Table:
        """Per block, how many of each text's own hashes occur in other blocks."""
        ones, manys = ([np.frombuffer(x.as_buffer(), "<u4") for x in rows[c]] for c in ("one", "many"))
        times = np.zeros(_SLOTS + 1, np.uint8)
        for own in ones:
            slots = own & _SLOTS
            times[slots] = np.minimum(times[slots] + 1, 2)
        for many in manys:
            times[many & _SLOTS] = 2
        out = []
        for own, counts in zip(ones, rows["counts"].to_pylist()):
            hits = np.concatenate(([0], np.cumsum(times[own & _SLOTS] > 1)))
            ends = np.concatenate(([0], np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)))
            out.append(np.diff(hits[ends]).astype("<u4").tobytes())
        return pa.table({"block": rows["block"], "docs": rows["docs"], "shared": pa.array(out, pa.binary()), "about": rows["about"]})

    def add(rows: pa.Table) -> pa.Table:
        about = np.frombuffer(next(x for x in rows["about"].to_pylist() if x is not None), _DOC).copy()
        for held, shared in zip(rows["docs"].to_pylist(), rows["shared"].to_pylist()):
            about["shared"][np.frombuffer(held, "<u4")] += np.frombuffer(shared, "<u4")
        ids = about["doc_id"].copy()
        return pa.table({"key": about["key"].copy(), "doc_id": pa.array(ids, mask=ids == np.iinfo(np.int64).min),
                         "size": about["size"].copy(), "same": pa.array(about["same"].tolist(), pa.binary()),
                         "shared": about["shared"].copy()})

    packed = docs.mapInArrow(pack, "range int, block long, one binary, docs binary, counts binary, many binary, about binary")
    counted = packed.groupBy("range").applyInArrow(count, "block long, docs binary, shared binary, about binary")
    return counted.groupBy("block").applyInArrow(add, "key long, doc_id long, size long, same binary, shared long")


def _low(hashes: np.ndarray) -> bytes:
    """The low half of each hash, which tells the counters of a range apart."""
    return hashes.astype("<u4").tobytes()


def link_sets(ids: np.ndarray, hashes: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets that similar pairs connect, as two arrays of ids.

    Set ``i`` is ``hashes[ends[i]:ends[i + 1]]``; the sets come in order of size. Sets
    of the largest group are not probed, since every set outside it is probed itself.
    """
    n, sizes = len(ids), np.diff(ends)
    names, codes = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    lists, starts = owner[order], np.searchsorted(codes[order], np.arange(len(names) + 1))
    group = np.arange(n)
    places = codes[order] * n + lists  # every index list in order of size
    weight = np.add.reduceat(np.diff(starts)[codes], ends[:-1])
    left, right = [], []
    main = -1
    for i in np.argsort(-weight, kind="stable"):
        if group[i] == main:
            continue
        low, high = np.searchsorted(sizes * 100, percent * sizes[i]), np.searchsorted(
            sizes * percent, 100 * sizes[i], "right")
        own = codes[ends[i]:ends[i + 1]]
        begin, end = np.searchsorted(places, own * n + low), np.searchsorted(places, own * n + high)
        near = lists[gather(begin, end - begin)]
        both = np.bincount(near - low, minlength=high - low)
        alike = low + np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[low:high] - both))
        for other in np.unique(group[alike]):
            if other != group[i]:
                left.append(ids[i])
                right.append(ids[alike[np.argmax(group[alike] == other)]])
        merged = np.isin(group, group[alike])
        group[merged] = group[i] if main < 0 or main not in group[alike] else main
        if main < 0:
            main = group[i]
    return np.array(left, np.int64), np.array(right, np.int64)


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5, range_size: int = 4_000_000,
                      block: int = 1000) -> DataFrame:
    """``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``first_key`` of every document.

    Documents link when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` that links reach, and ``first_key`` that document's ``key``, a hash of id and text. A shorter text counts as one shingle; a null text or
    one without words is empty and links with nothing. Repeated rows are returned
    once each. A null ``doc_id`` links like any other, but names a component
    only where there is no other. No documents give no rows.
    """
    docs = docs.select(row_key("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), "text")
    counted = stored(_shared_counts(docs, width, range_size))
    classes = stored(counted.where("size > 0").groupBy("same").agg(
        F.min("key").alias("key"), F.max("size").alias("size"), F.max("shared").alias("shared"),
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias("first")))
    likely = classes.where(F.col("shared") * 100 >= F.col("size") * percent).select("key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, ends = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), hashes.view(np.int64))],
                names=["key", "hashes"])

    found = stored(docs.join(small(likely), "key", "left_semi").select("key", "text")
                   .mapInArrow(sets, "key long, hashes array<long>").dropDuplicates(["key"]))
    each = found.select("key", F.explode("hashes").alias("hash"))
    times = each.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    size, first = F.size("hashes"), F.col("first")
    prefix = size - F.ceil(size * percent / 100).cast("int") + 1  # one of these is in any similar set
    rare = (each.join(times, "hash").groupBy("key").agg(
                F.sort_array(F.collect_list(F.struct("times", "hash"))).alias("first"))
            .join(found.select("key", prefix.alias("prefix"), size.alias("size")), "key")
            # shingles of one set alone come before all others
            .withColumn("take", F.col("prefix") - (F.col("size") - F.size(first))).where("take > 0")
            .select("key", F.explode(F.slice(first, F.lit(1), F.col("take"))["hash"]).alias("hash")))
    rare = stored(rare)
    heads = rare.groupBy("hash").agg(F.min("key").alias("head"))
    families = components(rare.join(heads, "hash").select("key", "head").distinct())
    links = _links_in_families(found, stored(families), percent, block)
    groups = components(links)
    return _name_components(counted, classes, stored(groups))


def _links_in_families(found: DataFrame, families: DataFrame, percent: int, block: int) -> DataFrame:
    """Links within families. A large family is cut into blocks by size, and every two
    blocks whose sizes can match meet in a task of their own."""
    sized = families.join(found.select(F.col("key").alias("node"), F.size("hashes").alias("size")), "node")
    per_size = sized.groupBy("root", "size").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("root").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_size.withColumn("before", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    # sets of one size are spread by their key over the blocks that this size fills
    blocks = sized.join(starts, ["root", "size"]).select(
        "node", "root", "size", F.floor((F.col("before") + F.pmod("node", "n")) / block).alias("block"))
    blocks = stored(blocks)
    spans = blocks.groupBy("root", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    other = spans.toDF("root", "b", "b_least", "b_most")
    pairs = (spans.join(other, "root").where("block <= b").where(F.col("b_least") * percent <= F.col("most") * 100)
             .select("root", "block", "b"))
    meet = pairs.select("root", "block", F.struct("block", "b").alias("pair")).union(
        pairs.where("block < b").select("root", "b", F.struct("block", "b").alias("pair")))
    members = (blocks.join(meet, ["root", "block"]).join(found.withColumnRenamed("key", "node"), "node")
               .select("root", "pair", "node", "hashes"))

    def link(rows: pa.Table) -> pa.Table:
        lists = rows["hashes"].combine_chunks()
        sizes = np.diff(np.asarray(lists.offsets))
        order = np.argsort(sizes, kind="stable")
        lists = lists.take(pa.array(order))
        left, right = link_sets(np.asarray(rows["node"])[order], np.asarray(lists.flatten()),
                                np.concatenate(([0], np.cumsum(sizes[order]))), percent)
        return pa.table({"a": left, "b": right})

    return members.groupBy("root", "pair").applyInArrow(link, "a long, b long")


def _name_components(counted: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """The first document of each group of classes, for every document."""
    linked = classes.join(groups, F.col("key") == F.col("node"))
    names = linked.groupBy("root").agg(F.min("first").alias("of_group"))
    named = linked.join(names, "root").select("same", "of_group")
    classes = classes.select("same", "first").join(named, "same", "left")
    classes = classes.select("same", F.coalesce("of_group", "first").alias("first"))
    empty = F.col("size") == 0
    return counted.join(classes, "same", "left").select(
        "key", "doc_id", F.col("size").alias("n_shingles"),
        F.when(empty, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.when(empty, F.col("key")).otherwise(F.col("first.key")).alias("first_key"))


def keep_one_of_each(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with only the first document of each component, and of repeated rows one.

    Texts without words all stay.
    """
    found = similar_documents(docs, **limits).where("n_shingles > 0")
    marked = stored(found.groupBy("key").agg(F.min("first_key").alias("first_key"), F.count("*").alias("n"))
                    .where("key != first_key OR n > 1").select("key", F.expr("key = first_key").alias("repeated")))
    rows = keyed(docs, "doc_id", "text")
    single = rows.join(small(marked.select("key")), "key", "left_anti")
    repeated = rows.join(small(marked.where("repeated").select("key")), "key")
    return single.union(repeated.groupBy("key").agg(F.first("row").alias("row"))).select("row.*")
