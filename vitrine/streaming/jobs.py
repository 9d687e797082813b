"""Streaming jobs over order-line files as they arrive.

Each job reads a folder of Parquet order-line files as a stream with the
declared schema and keeps its progress in a
checkpoint folder, so a stopped job restarted on the same folders resumes
where it left off without losing or repeating lines. Runs use the
``availableNow`` trigger: everything that has arrived is processed, in as
many micro-batches as needed, and the query stops.

The rollups write each micro-batch's own totals to a folder of its own; a replayed batch
overwrites it, so nothing counts twice. A line whose receipt is not there yet is kept
beside them under its receipt and counts once the receipt has come. Current totals
are the sum of all batches (:func:`daily_totals`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.ranking import top_n_per_group
from vitrine.functions.spread import dealt, tasks_for
from vitrine.sources.schemas import SCHEMAS

LINE_SCHEMA = SCHEMAS["detailreceipt"]
_TOTALS = "order_day date, productId bigint, receiptId bigint, lines bigint, units bigint"
_TOTAL_KEYS = ["order_day", "productId", "receiptId"]


def read_lines(spark: SparkSession, source_dir: str, files_per_batch: int | None = None):
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def ingest_order_lines(spark: SparkSession, source_dir: str, sink_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append every arriving order-line file to the Parquet table ``sink_dir``.

    The file sink commits each micro-batch in its metadata log together with
    the checkpointed source offsets, so every input row lands exactly once.
    Returns the sink table as committed so far.
    """
    query = (read_lines(spark, source_dir, files_per_batch).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(sink_dir))
    query.awaitTermination()
    return spark.read.schema(LINE_SCHEMA).parquet(sink_dir)


def _totals(rows: DataFrame, lines: Column, units: Column) -> DataFrame:
    """Lines and units per day and product; lines without a known day stay apart by receipt."""
    return rows.groupBy(*_TOTAL_KEYS).agg(
        F.sum(lines).cast("bigint").alias("lines"), F.coalesce(F.sum(units), F.lit(0)).cast("bigint").alias("units"))


def _days(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("timeOrder").isNotNull()).select(
        F.col("id").alias("receiptId"), F.to_date("timeOrder").alias("order_day"))


def take_totals(spark: SparkSession, source_dir: str, receipts: DataFrame, sink_dir: str, checkpoint_dir: str,
                files_per_batch: int | None = None) -> None:
    """Add the lines that have arrived to the totals in ``sink_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("productId").isNotNull() & F.col("receiptId").isNotNull())
        low, high = lines.agg(F.min("receiptId"), F.max("receiptId")).first()
        # lines come about in order of their receipts, so few files of receipts hold these
        known = _days(receipts.where(F.col("id").between(low, high)))
        tasks = tasks_for(lines, known)
        dated = dealt(lines, tasks, "receiptId").join(dealt(known, tasks, "receiptId"), "receiptId", "left").select(
            "order_day", "productId", F.when(F.col("order_day").isNull(), F.col("receiptId")).alias("receiptId"), "quantity")
        _totals(dealt(dated, tasks, *_TOTAL_KEYS), F.lit(1), F.col("quantity")).write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))

    query = (read_lines(spark, source_dir, files_per_batch).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


COMPACTED = "_compacted"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_base(spark: SparkSession, sink_dir: str) -> int | None:
    """Highest batch id covered by a compacted base of ``sink_dir``, if any."""
    hpath, fs = _hadoop_path(spark, os.path.join(sink_dir, COMPACTED))
    if not fs.exists(hpath):
        return None
    done = [st.getPath().getName() for st in fs.listStatus(hpath)]
    ups = [int(n.split("=", 1)[1]) for n in done
           if n.startswith("upto=") and fs.exists(
               spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                   os.path.join(sink_dir, COMPACTED, n, "_SUCCESS")))]
    return max(ups) if ups else None


def _taken_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows of the newest base (see :func:`compact_totals`) and of the batches after it."""
    hpath, fs = _hadoop_path(spark, sink_dir)
    if not fs.exists(hpath):
        return spark.createDataFrame([], _TOTALS)
    batches = spark.read.schema(f"{_TOTALS}, batch_id bigint").parquet(sink_dir)
    upto = _latest_base(spark, sink_dir)
    if upto is None:
        return batches.drop("batch_id")
    base = spark.read.schema(_TOTALS).parquet(os.path.join(sink_dir, COMPACTED, f"upto={upto}"))
    return batches.where(F.col("batch_id") > F.lit(upto)).drop("batch_id").unionByName(base)


def daily_totals(spark: SparkSession, sink_dir: str, receipts: DataFrame) -> DataFrame:
    """``order_day``, ``productId``, ``lines`` and ``units`` of all lines taken whose receipt has come."""
    taken = _taken_totals(spark, sink_dir)
    early = (taken.where(F.col("order_day").isNull()).drop("order_day").join(_days(receipts), "receiptId")
             .select("order_day", "productId", F.lit(None).cast("bigint").alias("receiptId"), "lines", "units"))
    dated = taken.where(F.col("order_day").isNotNull()).unionByName(early)
    return _totals(dealt(dated, tasks_for(taken), *_TOTAL_KEYS), F.col("lines"), F.col("units")).drop("receiptId")


def compact_totals(spark: SparkSession, sink_dir: str) -> int | None:
    """Sum every batch so far into one base.

    The base is written to ``<sink>/_compacted/upto=<last batch id>`` (Spark
    skips folders starting with ``_`` when reading the sink), and later reads
    prune the batches it covers. Nothing is deleted. Returns the last batch
    id covered, or None for an empty sink. Run it while the stream is stopped
    or between triggers.
    """
    row = spark.read.parquet(sink_dir).agg(F.max("batch_id").alias("m")).first()
    if row is None or row["m"] is None:
        return None
    upto = int(row["m"])
    base = _totals(_taken_totals(spark, sink_dir), F.col("lines"), F.col("units"))
    base.write.mode("overwrite").parquet(os.path.join(sink_dir, COMPACTED, f"upto={upto}"))
    return upto


def daily_units_stream(spark: SparkSession, source_dir: str, receipts: DataFrame, sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Keep lines and units per product per order day up to date as lines arrive.

    Lines count however late they arrive, and also if they come before their
    receipt. Returns the current totals.
    """
    take_totals(spark, source_dir, receipts, sink_dir, checkpoint_dir, files_per_batch)
    return daily_totals(spark, sink_dir, receipts)


def weekly_best_stream(spark: SparkSession, source_dir: str, receipts: DataFrame,
                       sink_dir: str, checkpoint_dir: str, n: int = 8,
                       files_per_batch: int | None = None) -> DataFrame:
    """Seven-day best sellers, windows sliding by one day, kept up to date as lines arrive.

    The windows ``[D, D + 7 days)`` are assembled from the daily totals when read: each day
    feeds the seven windows starting on it and the six midnights before. Returns the
    top ``n`` of every window from the current totals.
    """
    daily = daily_units_stream(spark, source_dir, receipts, sink_dir, checkpoint_dir, files_per_batch)
    # a product has a row a day, so its days can meet in one task
    windows = (dealt(daily, tasks_for(_taken_totals(spark, sink_dir)), "productId", times=7).select(F.explode(F.sequence(F.date_sub("order_day", 6), F.col("order_day")))
                            .alias("_start"), "productId", "units")
               .groupBy("_start", "productId").agg(F.sum("units").cast("bigint").alias("units"))
               .select(F.col("_start").cast("timestamp_ntz").alias("window_start"),
                       (F.col("_start").cast("timestamp_ntz") + F.expr("INTERVAL 7 DAYS"))
                       .alias("window_end"), "productId", "units"))
    ranked = top_n_per_group(windows, ["window_start"], [F.desc("units"), F.desc("productId")], n)
    return ranked.select("window_start", "window_end", "position", "productId", "units")
