"""Streaming jobs from one named table to another.

Every job appends to a named table under a checkpoint of its own, so a stop and
restart neither loses nor repeats output (Spark commits each micro-batch to the
table exactly once).  The caller chooses the trigger and gets the
``StreamingQuery`` back; by default a job fires every five minutes.
"""

from __future__ import annotations

import os

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mlcycle.operators.features import sliding_window_counts
from mlcycle.session import work_dir

DEFAULT_TRIGGER = "5 minutes"
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK = "30 minutes"


def read_table_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a named table as a stream, oldest files first: what it holds, then what is appended."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.table(table)


def checkpoint_of(spark: SparkSession, target: str) -> str:
    """The folder below the work folder where the stream into this named table keeps its progress."""
    return os.path.join(work_dir(spark), "checkpoints", target.replace("`", ""))


def _start(df: DataFrame, target: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_of(df.sparkSession, target)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.toTable(target)


def window_features_stream(stream: DataFrame, key: str = "customer_id", ts: str = "event_ts",
                           amount: str = "amount", size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                           watermark: str = WATERMARK) -> DataFrame:
    """Per key and sliding window: count and sum, written once a window closes.

    The watermark trails the newest event time seen in earlier micro-batches
    by ``watermark``.  A row is dropped from each of its windows that has
    already closed and still counts in the ones that remain open; the
    windows' state is freed when they close.  Tumbling windows are the case
    ``slide == size``.
    """
    return sliding_window_counts(stream.withWatermark(ts, watermark), key, ts, amount, size, slide)


def start_window_features(stream: DataFrame, target: str, *, trigger: str | None = None,
                          available_now: bool = False, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                          watermark: str = WATERMARK) -> StreamingQuery:
    """Append feature windows to the named table ``target`` once they close."""
    feats = window_features_stream(stream, size=size, slide=slide, watermark=watermark)
    return _start(feats, target, trigger, available_now)


def start_table_copy(stream: DataFrame, target: str, *, trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Append every row of the source to the named table ``target`` unchanged."""
    return _start(stream, target, trigger, available_now)


def start_scoring(stream: DataFrame, model: Transformer, columns: list[str], target: str, *,
                  trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Score each micro-batch with a fitted model (stateless) and append the
    chosen columns; equal to scoring the same rows in batch."""
    return _start(model.transform(stream).select(*columns), target, trigger, available_now)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` run to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("streaming run did not finish in time")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
