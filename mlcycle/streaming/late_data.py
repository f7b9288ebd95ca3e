"""Audit of late rows for the sliding-window feature stream, in batch.

Micro-batches are the source's load instants in ascending order.  The
watermark in force for a batch is the newest event time of all earlier
batches minus the delay.  A row is partly late when some of its windows have
closed by then, and dropped when even its last window has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlcycle.functions.columns import parse_duration_us


def late_row_audit(events: DataFrame, ts: str = "event_ts", batch_col: str = "ingest_ts",
                   size: str = "15 minutes", slide: str = "5 minutes", delay: str = "30 minutes") -> DataFrame:
    """Per micro-batch: its watermark, rows, partly late rows and dropped rows.

    Rows are first reduced to one row per batch (row count and newest event
    time); the running maximum over batches runs on that small table, and
    each row then meets its batch's watermark through an equi-join.
    """
    size_us, slide_us, delay_us = (parse_duration_us(v) for v in (size, slide, delay))
    rows = events.filter(F.col(ts).isNotNull()).select(batch_col, F.unix_micros(ts).alias("_t"))
    per_batch = rows.groupBy(batch_col).agg(F.max("_t").alias("_max_t"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(batch_col, (F.max("_max_t").over(w) - F.lit(delay_us)).alias("_wm"))
    if size_us % slide_us:
        raise ValueError("the window size must be a multiple of the slide")
    # A row at t lies in the windows starting at s, s - slide, ... with s = t
    # rounded down to the slide: the first of them ends at s + slide, the
    # last at s + size.
    last_start = F.col("_t") - F.pmod(F.col("_t"), F.lit(slide_us))
    last_end = last_start + F.lit(size_us)
    first_end = last_start + F.lit(slide_us)
    joined = rows.join(marks, batch_col, "inner")
    out = joined.groupBy(batch_col).agg(
        F.first("_wm").alias("_wm"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(first_end <= F.col("_wm")).alias("n_partly_late"),
        F.count_if(last_end <= F.col("_wm")).alias("n_dropped"))
    return out.select(batch_col, F.timestamp_micros("_wm").alias("watermark"), "n_rows",
                      "n_partly_late", "n_dropped")
