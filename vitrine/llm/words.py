"""Words of Arrow text columns as flat arrays, for numpy code inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\t\n\v\f\r"
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes.

    A single longer text stays whole. Memory that Arrow no longer needs goes back after
    each batch, since idle Python workers would keep it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(np.asarray(sizes, np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def spaced(texts: pa.Array, lower: bool, spaces: bytes = SPACES) -> pa.Array:
    """The texts (null: empty) with ``spaces`` as blanks and, if asked, A-Z in lower case."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    table = np.arange(256, dtype=np.uint8)
    table[list(spaces)] = 32
    if lower:
        table[65:91] += 32
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    return pa.StringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(table[np.frombuffer(data, np.uint8)]),
        offset=texts.offset)


def split_words(texts: pa.Array, lower: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space, and where each text's words begin.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``; a null or blank text has none.
    """
    lists = pc.split_pattern(spaced(texts, lower), " ")
    flat = lists.flatten()
    full = np.asarray(pc.not_equal(flat, ""))
    offsets = np.asarray(lists.offsets, np.int64)
    bounds = np.concatenate(([0], np.cumsum(full)))[offsets - offsets[0]]
    return flat.filter(pa.array(full)).dictionary_encode(), bounds


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the runs ``start, start + 1, ...`` of the given lengths, in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
