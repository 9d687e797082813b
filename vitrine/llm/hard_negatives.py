"""Hard negatives by a vertical scan of vectors.

Vectors are stored as blocks of columns, a column per dimension. For each anchor, a
block's columns are read in the order of the anchor's largest components. After each
few columns, the least and the most that the rest can add bound every candidate's
score; candidates that can no longer be among the best of any wanted range of scores
leave. What stays to the end has exact scores.

Two scans are needed: the first finds each anchor's nearest vectors of its own label,
the positives; their scores set the ranges for the second, among other labels. Spark
pairs blocks of anchors with blocks of vectors; a pair yields at most a few rows for
each anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

#: Components in a block of vectors and in a block of anchors.
_BLOCK_SIZE, _ANCHORS_SIZE = 1 << 20, 1 << 16
#: Columns read between two looks at the bounds.
_STEP = 8
_BLOCK = pa.schema([("size", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("columns", pa.binary()),
                    ("positives", pa.list_(pa.list_(pa.list_(pa.int64()))))])
_FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def vertical_scan(columns: np.ndarray, least: np.ndarray, most: np.ndarray, anchor: np.ndarray, rows: np.ndarray,
                  ranges: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that may be among the ``k`` best scores of any of the ``ranges``, and their scores.

    ``columns`` has a row per dimension; ``least`` and ``most`` are their extremes.
    Scores are inner products with ``anchor``; ties with the k-th score all stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * least, anchor * most], axis=0)[:, order]
    rest = np.concatenate((np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))), axis=1)
    scores = np.zeros(len(rows), columns.dtype)
    whole = len(rows) == columns.shape[1]
    for start in range(0, len(order), _STEP):
        now = order[start:start + _STEP]
        scores += anchor[now].astype(columns.dtype) @ (columns[now] if whole else columns[np.ix_(now, rows)])
        low, high = map(float, rest[:, min(start + _STEP, len(order))])
        alive = np.zeros(len(rows), bool)
        for bottom, top in ranges:
            able = (scores + high >= bottom) & (scores + low <= top)
            sure = scores[(scores + low >= bottom) & (scores + high <= top)]
            if len(sure) >= k:  # k vectors reach at least this bound
                able &= scores + high >= np.partition(sure, len(sure) - k)[len(sure) - k] + low
            alive |= able
        if not alive.all():
            rows, scores, whole = rows[alive], scores[alive], False
    return rows, scores


def _blocks(vectors: DataFrame, components: int) -> DataFrame:
    """Rows of ``vec_id``, ``label``, ``embedding`` and ``positives`` as blocks of vectors of one size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = defaultdict(list)

        def block(size: int) -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting.pop(size))
            values = np.concatenate([np.asarray(c.flatten(), float) for c in rows["embedding"].chunks]).reshape(-1, size)
            return pa.RecordBatch.from_pylist([{
                "size": size, "ids": np.asarray(rows["vec_id"]).tobytes(), "labels": np.asarray(rows["label"]).tobytes(),
                "columns": np.floor(256 * values).T.tobytes(), "positives": rows["positives"].to_pylist()}], schema=_BLOCK)

        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("embedding")))
            for size in np.unique(sizes).tolist():
                own, limit = batch.filter(pa.array(sizes == size)), max(1, components // size)
                while len(own):
                    room = limit - sum(map(len, waiting[size]))
                    waiting[size].append(own.slice(0, room))
                    own = own.slice(room)
                    if room <= len(waiting[size][-1]):
                        yield block(size)
        for size in list(waiting):
            yield block(size)

    return vectors.select("vec_id", "label", "embedding", "positives").mapInArrow(
        pack, "size long, ids binary, labels binary, columns binary, positives array<array<array<long>>>")


def _scan(blocks: DataFrame, anchors: DataFrame, same: bool, k: int, percents: tuple[int, int]) -> DataFrame:
    """For each anchor and each of its ``positives``, at least the best ``k`` vectors of each block
    with the ``same`` or another label, in the range that the positive's score sets."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            ids, labels, own, of = (np.frombuffer(pair[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
            columns, wanted = (np.frombuffer(pair[c]).reshape(pair["size"], -1) for c in ("columns", "a_columns"))
            least, most = columns.min(axis=1), columns.max(axis=1)
            if (np.abs(wanted).max(axis=1) * np.maximum(-least, most)).sum() < 1 << 24:
                columns = columns.astype(np.float32)  # still exact
            found = []
            for anchor, vec_id, label, positives in zip(wanted.T, own, of, pair["positives"]):
                rows = np.flatnonzero((labels == label) & (ids != vec_id) if same else labels != label)
                ranges = [(-np.inf, np.inf) if p is None else (-(-percents[0] * p // 100), percents[1] * p // 100)
                          for _, p in positives]
                rows, scores = vertical_scan(columns, least, most, anchor, rows, ranges, k)
                for (positive, score), (bottom, top) in zip(positives, ranges):
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                    best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
                    found.append(pa.RecordBatch.from_arrays(
                        [pa.array([x] * len(best), pa.int64()) for x in (vec_id, positive, score)]
                        + [pa.array(ids[rows[best]]), pa.array(scores[best].astype(np.int64))], schema=_FOUND))
            yield from pa.Table.from_batches(found, _FOUND).combine_chunks().to_batches()

    renamed = anchors.select(F.col("size").alias("a_size"), *[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "columns")], "positives")
    pairs = blocks.drop("positives").crossJoin(renamed).where("size = a_size")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(scan, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   percents: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, ``anchors`` the ``vec_id`` of some of them.
    Components count in 256ths, rounded down; a score is the inner product. An anchor's
    positives are the best ``positives`` other vectors of its label. For each, the best
    ``negatives`` of other labels are returned whose scores are within ``percents`` of the positive's.
    Ties go to the smaller ``vec_id``.

    Vectors without an id, a label or all their components (null, NaN or infinite ones) take no
    part. Repeated ids count once. Only vectors of equal length are compared. Anchors
    without a positive or a negative give no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
             .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropDuplicates(["vec_id"]))
    own = whole.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id")
    blocks = stored(_blocks(whole.withColumn("positives", F.lit(None).cast("array<array<long>>")), _BLOCK_SIZE))
    blocks = blocks.repartition(max(1, blocks.count()))  # a pair of blocks is work for a task
    every = F.array(F.array(F.lit(None).cast("long"), F.lit(None).cast("long")))
    near = _scan(blocks, stored(_blocks(own.withColumn("positives", every), _ANCHORS_SIZE)), True, positives, percents)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.array("vec_id", "score")).alias("positives"))
    found = _scan(blocks, stored(_blocks(own.join(near, "vec_id"), _ANCHORS_SIZE)), False, negatives, percents)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
