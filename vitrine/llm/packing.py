"""Best-two-fit packing of tokenized documents into sequences of a fixed length.

Documents of one length are alike to a packer, so the packing is planned on the
number of documents of each length: at most ``capacity`` numbers, however many
documents there are. A planned sequence (so many documents of this length, so
many of that) is repeated as often as the documents left allow. Each document
then finds its place from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.tokens import ENCODED_BYTES, encoder, tokenizer_file
from vitrine.llm.words import slices

_RANKS = 1 << 40  # more documents than any length has


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 keep_ids: bool) -> DataFrame:
    """The documents' ids in pieces of at most ``capacity``, each with its number
    (``nth``) among its task's pieces of that length."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4")
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            rows = []
            for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                own = np.concatenate((ids[a:b], end))
                for piece, start in enumerate(range(0, len(own), capacity)):
                    data = own[start:start + capacity].tobytes()
                    n = len(data) // 4
                    rows.append((i, piece, start, n, zlib.crc32(data), seen[n],
                                 data if keep_ids else None))
                    seen[n] += 1
            at, *columns = zip(*rows)
            arrays = [batch.column("doc_id").take(pa.array(at))]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays += [pa.array(c, k) for c, k in zip(columns, kinds)]
            arrays.append(pa.array([part] * len(at), pa.int32()))
            yield pa.RecordBatch.from_arrays(arrays, names=[
                "doc_id", "piece", "start", "length", "ids_crc32", "nth", "ids", "part"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
             "nth long, ids binary, part int")


def plan_sequences(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Best-two-fit over ``counts[length]`` documents, as runs of ranks per length.

    A sequence is filled with the longest documents that fit. Then its smallest
    document makes room for the two unpacked ones that fill the gap best, if they
    fill it better. Ranks from ``rank`` on of a ``length`` go to the sequences
    from ``sequence`` on, ``each`` in one, from ``offset`` on.
    """
    left, taken, sequence, runs = counts.copy(), np.zeros_like(counts), 0, []
    left[0] = 0
    while (lengths := np.flatnonzero(left)).size:
        chosen, gap, i = {}, capacity, lengths.size
        while gap and (i := int(np.searchsorted(lengths[:i], gap, "right"))):
            n = int(lengths[i - 1])
            chosen[n] = int(min(left[n], gap // n))
            gap, i = gap - chosen[n] * n, i - 1
        smallest = min(chosen)
        if gap and (len(chosen) > 1 or chosen[smallest] > 1):
            pair = _best_pair(left, chosen, gap + smallest)
            if sum(pair) > smallest:
                for n, more in ((smallest, -1), (pair[0], 1), (pair[1], 1)):
                    chosen[n] = chosen.get(n, 0) + more
                chosen = {n: k for n, k in chosen.items() if k}
        times = min(int(left[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, taken[n], sequence, k, offset))
            left[n] -= times * k
            taken[n] += times * k
            offset += k * n
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T))


def _best_pair(left: np.ndarray, chosen: dict[int, int], room: int) -> tuple[int, int]:
    """The two lengths still to be had that fill ``room`` best, or (0, 0)."""
    free = left[:room + 1].copy()
    for n, k in chosen.items():
        if n <= room:
            free[n] -= k
    lengths = np.arange(room + 1)
    below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
    first = np.flatnonzero(free > 0)
    second = below[room - first]
    good = (second > 0) & ((second != first) | (free[first] > 1))
    if not good.any():
        return 0, 0
    best = int(np.argmax(np.where(good, first + second, 0)))
    return int(first[best]), int(second[best])


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1,
                   tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with the sequence and the offset they are packed at.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is
    its ids and ``end_id``; only longer ones than ``capacity`` are cut. A null or
    empty text is ``end_id`` alone. Repeated rows are packed once each, as are rows
    whose ``doc_id`` is null. No documents give no rows. ``keep_ids`` adds the ids
    as little-endian 32-bit numbers.
    """
    pieces = stored(token_pieces(docs, tokenizer_file(tokenizer), end_id, capacity, keep_ids))
    by_task = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # <= capacity rows
        counts[row.length] = row.n
    plan = plan_sequences(counts, capacity)
    keys = plan["length"] * _RANKS + plan["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c), np.int64) for c in ("length", "nth"))
            run = np.searchsorted(keys, length * _RANKS + rank, "right") - 1
            turn, nth = np.divmod(rank - plan["rank"][run], plan["each"][run])
            kept = [c for c in batch.schema.names if c != "nth"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(plan["sequence"][run] + turn),
                 pa.array(plan["offset"][run] + nth * length)],
                names=[*kept, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    ranked = (pieces.join(offsets, ["length", "part"])
              .select(*columns, (F.col("nth") + F.col("before")).alias("nth")))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "nth")
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
