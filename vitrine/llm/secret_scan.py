"""Secrets in texts, with a random forest that removes false findings.

A scan finds long runs of letters and digits, and values of any length that are
assigned to names like ``password``. Whether one is a secret shows in its
length, how often it changes between kinds of characters, how much of it is made of
dictionary words, where it was found and which words stand beside it. The forest
learns these from findings that people or rules have labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.words import slices

_RUN = re.compile(r"[A-Za-z0-9_/+-]{16,}")
_SIGN = re.compile("[=:]+>?")
_NAME = re.compile(r"""(?:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private)[_-]?key)\w{0,20}["']?\s{0,3}$""",
                   re.IGNORECASE)
_VALUE = re.compile(r"""\s{0,3}(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;()<>{}\[\]]+))""")
_WORD = re.compile(r"\w+")


def _spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text begin and end; a run inside an assigned value is part of it."""
    spans = []
    for sign in _SIGN.finditer(text):
        if (not spans or spans[-1][1] <= sign.start()) and _NAME.search(text[max(0, sign.start() - 45):sign.start()]):
            if value := _VALUE.match(text, sign.end()):
                spans.append(value.span(value.lastindex))
    inside, k = list(spans), 0
    for m in _RUN.finditer(text):
        while k < len(inside) and inside[k][1] <= m.start():
            k += 1
        if any(c.isdigit() for c in m[0]) and not (k < len(inside) and inside[k][0] <= m.start()):
            spans.append(m.span())
    return sorted(spans)


def scan(docs: DataFrame, path: str = "source") -> DataFrame:
    """A row per run of 16 or more letters, digits and ``_/+-`` with a digit among them, and
    per value assigned to a name that tells of a secret.

    ``docs`` has ``doc_id``, ``text`` and the ``path`` column. Returns ``doc_id``, ``path``,
    ``start`` (in characters), ``value``, and the last word ``before`` and the first
    ``after`` it within 40 characters. Null texts have no findings.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            at, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for begin, end in _spans(text or ""):
                    before = _WORD.findall(text[max(0, begin - 40):begin])
                    after = _WORD.findall(text[end:end + 40])
                    at.append(i)
                    rows.append((begin, text[begin:end], before[-1].lower() if before else "",
                                 after[0].lower() if after else ""))
            start, *texts = zip(*rows) if rows else ((), (), (), ())
            own = batch.take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("path"), pa.array(start, pa.int64()), *(pa.array(t, pa.string()) for t in texts)],
                names=["doc_id", "path", "start", "value", "before", "after"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(path).cast("string").alias("path"), "text").mapInArrow(
        find, f"doc_id {kind}, path string, start long, value string, before string, after string")


def dictionary(docs: DataFrame, words: int = 5000) -> DataFrame:
    """The most frequent words of three letters or more in all texts, in lower case."""
    each = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") > 2)
    return each.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words).select("word")


def described(findings: DataFrame, known: DataFrame) -> DataFrame:
    """Findings with the features that the forest reads."""
    value = F.col("value")
    kinds = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
                        "A" * 26 + "a" * 26 + "0" * 10)
    parts = (findings.select("value").distinct()
             .select("value", F.explode(F.split(F.lower("value"), "[^a-z]+")).alias("word"))
             .join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered")))
    context = F.array(*[F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(""))) for c in ("path", "before", "after")])
    return findings.join(parts, "value", "left").select(
        *findings.columns, F.length("value").cast("double").alias("length"),
        ((F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / F.length("value")).alias("changes"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length("value")).alias("digits"),
        (F.coalesce("covered", F.lit(0)) / F.length("value")).alias("coverage"), context.alias("context"))


def train(labelled: DataFrame, most: int = 20_000, trees: int = 30, seed: int = 7) -> PipelineModel:
    """A forest from described findings with ``label`` 1 for secrets and 0 for others.

    It is fitted on at most ``most`` of them, chosen by a hash of the finding.
    """
    sample = labelled.orderBy(F.xxhash64("value", "doc_id", "start")).limit(most)
    return Pipeline(stages=[
        HashingTF(inputCol="context", outputCol="words", numFeatures=256, binary=True),
        VectorAssembler(inputCols=["length", "changes", "digits", "coverage", "words"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=6, featureSubsetStrategy="0.3", seed=seed,
                               labelCol="label", featuresCol="features")]).fit(stored(sample))


def find_secrets(docs: DataFrame, labelled: DataFrame, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every finding in ``docs`` with its ``probability`` and whether it is a ``secret``.

    ``labelled`` has the columns of :func:`scan` and ``label``; rows without a label are
    not learnt from. Where it holds one label
    only, every finding gets that one; without labels every finding is kept as a secret.
    """
    known = stored(dictionary(docs))
    findings = described(stored(scan(docs, path)), known)
    labelled = stored(labelled.where("label IS NOT NULL"))
    labels = [r.label for r in labelled.select("label").distinct().limit(2).collect()]
    if len(labels) < 2:
        scored = findings.withColumn("probability", F.lit(float(labels[0] if labels else 1)))
    else:
        model = train(described(labelled, known))
        scored = model.transform(findings).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "path", "start", "value", "before", "after", "probability",
                         (F.col("probability") >= threshold).alias("secret"))
