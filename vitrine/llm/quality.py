"""Document quality rules, with the lines that many documents of a host repeat.

A line that many documents of one host share is page furniture, not content. Such
lines stay only in the document that has them first, and a document that consists
mostly of them is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import keyed, row_key, stored
from vitrine.llm.words import slices, split_words

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGITS = re.compile(r"\d+")
_BLANKS = " \t\n\v\f\r"


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])


def repeated_words(codes: np.ndarray, bounds: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that occur twice or more in it."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = max(0, len(codes) - width + 1)
    inside = np.flatnonzero(text[:n] == text[width - 1:]) if n else np.empty(0, np.int64)
    windows = [codes[inside + k] for k in range(width)] + [text[inside]]
    order = np.lexsort(windows)
    same = np.ones(max(0, len(order) - 1), bool)
    for column in windows:
        same &= column[order][1:] == column[order][:-1]
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] |= same
    again[:-2] |= same
    hit = np.zeros(len(codes), bool)
    for k in range(width):
        hit[inside[order[again[:-1]]] + k] = True
    return _sums(hit, bounds)


def document_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, and its lines as hashes.

    ``docs`` has ``key``, ``same``, ``doc_id``, ``host`` and ``text``. ``lines`` holds, for each
    line with a word, its number, the hash of the line in lower case with numbers
    alike, and its words.
    """
    names = ("key", "same", "doc_id", "host")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_type = pa.list_(pa.struct([("line", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())]))
        for batch in slices(batches, "text"):
            texts = pa.concat_arrays([pc.fill_null(batch.column("text").cast(pa.string()), "")])
            words, bounds = split_words(texts, lower=False)
            codes = np.asarray(words.indices)
            chars = np.asarray(pc.utf8_length(words.dictionary))[codes] if len(codes) else codes
            _, offsets, data = texts.buffers()
            marks = _SYMBOLS[np.frombuffer(data or b"", np.uint8)]
            ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
            repeats, lines = [], []
            for text in texts.to_pylist():
                full = [(i, x) for i, x in enumerate(text.split("\n")) if x.strip(_BLANKS)]
                repeats.append(len(full) - len({x for _, x in full}))
                split = [(i, _DIGITS.sub("0", x.lower()).split()) for i, x in full]
                lines.append([{"line": i, "hash": xxhash.xxh64_intdigest(" ".join(w)) - (1 << 63), "words": len(w)}
                              for i, w in split])
            columns = [np.diff(bounds), _sums(chars, bounds), _sums(marks, ends), np.array(repeats, np.int64),
                       repeated_words(codes, bounds)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names),
                 *(pa.array(c.astype(np.int64)) for c in columns), pa.array(lines, line_type)],
                names=[*names, *counts, "lines"])

    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in names]
    return docs.select(*names, "text").mapInArrow(measure, ", ".join(
        [*kinds, *(f"{c} long" for c in counts), "lines array<struct<line int, hash long, words int>>"]))


def common_lines(measured: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """``h``, ``x`` and ``keeper``: host and hash of each line that more of the host's documents
    hold than both limits allow, and the text that has it first.

    Documents of equal text count once, in the lines and in the host.
    """
    texts = stored(measured.groupBy("host", "same").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
                   .select("host", "same", "doc_id", F.array_distinct("lines.hash").alias("hashes")))
    sizes = texts.groupBy(F.col("host").alias("h")).agg(F.count("*").alias("of"))
    often = (texts.select("host", F.struct("doc_id", "same").alias("first"), F.explode("hashes").alias("x"))
             .groupBy("host", "x").agg(F.count("*").alias("n"), F.min("first").alias("first"))
             .where(F.col("n") > max_documents))
    return (often.join(sizes, F.col("host").eqNullSafe(F.col("h"))).where(F.col("n") > F.col("of") * max_share)
            .select("h", "x", F.col("first.same").alias("keeper")))


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = 5, max_share: float = 0.005,
                    min_left: float = 0.2, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict of every document, with the numbers of its ``common`` lines.

    ``docs`` has ``doc_id``, ``text`` and the ``host`` column. A document fails the base
    rules with fewer than ``min_words`` words or too many in repeated windows. It is
    also rejected if its common lines leave less than ``min_left`` of its words: lines that
    more than ``max_documents`` documents and ``max_share`` of its host's documents hold.
    The document that has such a line first keeps it, so a text with many near copies stays once;
    equal texts count as one document and fare alike. A null text has no words and fails;
    rows without a host form one host; repeated rows are all returned.
    """
    own = docs.select(row_key("doc_id", "text").alias("key"), row_key("text").alias("same"), "doc_id",
                      F.col(host).alias("host"), "text")
    measured = stored(document_measures(own))
    common = stored(common_lines(measured, max_documents, max_share))
    lines = measured.select("key", "same", "host", F.explode("lines").alias("l")).select("key", "same", "host", "l.*")
    found = (lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("hash") == F.col("x")) & (F.col("same") != F.col("keeper")))
             .select("key", "line", "words").distinct().groupBy("key").agg(F.sum("words").alias("gone"), F.sort_array(F.collect_set("line")).alias("common")))
    base_failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    return (measured.drop("lines", "host", "same").join(found, "key", "left")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~base_failed & (left >= F.col("n_words") * min_left)).drop("gone"))


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without rejected documents, and without common lines in the others."""
    verdicts = (judge_documents(docs, **limits).where("kept")
                .select("key", "common").dropDuplicates(["key"]))
    text = F.when(F.col("common").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(
        F.split("row.text", "\n"), lambda x, i: ~F.array_contains(F.col("common"), i)), "\n"))
    return keyed(docs, "doc_id", "text").join(verdicts, "key").select(
        *[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
