"""Token ids on disk: frequency ranks in one to four bytes, with separate control bytes.

A file is a run of blocks. A block ranks its own ids by frequency, so that the
common ones take one byte each. Its parts, all little-endian:

* four int64: documents, ids, distinct ids, data bytes
* the documents' keys (int64), a byte each that is 1 for a null key, their
  numbers of ids (int64)
* the distinct ids (uint32), the most frequent first
* control bytes, each with the byte lengths less one of four ranks, two bits each
* data bytes: the ranks, without their leading zero bytes

A control byte looks up in a table which of its 16 bytes are stored, so numpy
decodes a whole block at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.files import full_path, open_store
from vitrine.llm.tables import stored
from vitrine.llm.tokens import ENCODED_BYTES, encoder, tokenizer_file
from vitrine.llm.words import slices

_SHIFTS = np.array([0, 2, 4, 6])
#: Which of the 16 bytes of four ranks are stored, by control byte.
_STORED = (np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]).reshape(256, 16)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ``ranks``, filled up with zeros to a multiple of four."""
    ranks = np.concatenate((ranks, np.zeros(-len(ranks) % 4, np.int64))).astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << _SHIFTS).sum(axis=1).astype(np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ranks that :func:`encode_ranks` wrote."""
    whole = np.zeros((len(control), 16), np.uint8)
    whole[_STORED[control]] = data
    return whole.reshape(-1).view("<u4")[:n]


def write_block(sink, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.int64)
    rank[order] = np.arange(len(order))
    control, data = encode_ranks(rank[ids])
    nulls = np.asarray(keys.is_null()).astype(np.uint8)
    for part in (np.array([len(keys), len(ids), len(order), len(data)], "<i8"),
                 np.asarray(keys.fill_null(0)).astype("<i8"), nulls, lengths.astype("<i8"),
                 order.astype("<u4")):
        sink.write(part.tobytes())
    sink.write(control)
    sink.write(data)


def read_blocks(source) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ids and numbers of ids of each block of a file."""
    take = lambda n, kind: np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind)
    while len(head := take(4, "<i8")):
        n_docs, n_ids, n_distinct, n_data = head.tolist()
        keys, nulls, lengths = take(n_docs, "<i8"), take(n_docs, "u1"), take(n_docs, "<i8")
        distinct, control, data = take(n_distinct, "<u4"), take(-(-n_ids // 4), "u1"), take(n_data, "u1")
        yield pa.array(keys, mask=nulls > 0), distinct[decode_ranks(control, data, n_ids)], lengths


def write_token_files(docs: DataFrame, folder: str, end_id: int = 2,
                      tokenizer: str | None = None) -> DataFrame:
    """Write every document's ids and ``end_id`` in ascending ``doc_id`` order.

    Returns a row per file: ``path``, ``first_doc``, ``n_docs``, ``n_ids`` and
    ``start``, the number of ids in the files before it. A null or empty text has
    ``end_id`` alone; null keys come first; equal keys follow each other. A task
    that runs again writes another file, and only files in the result count.
    """
    path = tokenizer_file(tokenizer)
    folder = full_path(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = f"{folder}/{uuid.uuid4().hex}.ids"
        first, n_docs, n_ids, sink = None, 0, 0, None
        for batch in slices(batches, "text", ENCODED_BYTES):
            if sink is None:
                store, inner = open_store(target)
                store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                sink, first = store.open_output_stream(inner), batch.column("doc_id")[0].as_py()
            ids, bounds = encoder(path).encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            write_block(sink, batch.column("doc_id"), ids, np.diff(bounds) + 1)
            n_docs, n_ids = n_docs + batch.num_rows, n_ids + len(ids)
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": target, "first_doc": first, "n_docs": n_docs, "n_ids": n_ids}],
                schema=pa.schema([("path", pa.string()), ("first_doc", pa.int64()),
                                  ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = stored(ordered.mapInArrow(write, "path string, first_doc long, n_docs long, n_ids long"))
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian 32-bit numbers) of each document in the ``files`` of :func:`write_token_files`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, inner = open_store(row["path"])
                start = row["start"]
                with store.open_input_stream(inner) as source:
                    for keys, ids, lengths in read_blocks(source):
                        ends = np.cumsum(lengths)
                        yield pa.RecordBatch.from_arrays([
                            keys, pa.array(start + ends - lengths), pa.array(lengths),
                            pa.Array.from_buffers(pa.large_binary(), len(keys), [
                                None, pa.py_buffer(np.concatenate(([0], ends)) * 4),
                                pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"])
                        start += len(ids)

    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
