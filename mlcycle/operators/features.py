"""Per-entity features from an event table.

All operators take column names as arguments and return lazy DataFrames.
Aggregations use partial (map-side) aggregation, so a very frequent entity is
combined on every mapper before the shuffle.  Windows over raw rows are split
by time bucket so that no single entity has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mlcycle.functions.columns import (
    MICROS_PER_DAY, as_utc_timestamp_literal, day_end, is_finite, parse_duration_us, utc_day,
)


def _finite_or_null(c: str) -> Column:
    return F.when(is_finite(c), F.col(c))


def customer_features(events: DataFrame, key: str = "customer_id", ts: str = "event_ts",
                      amount: str = "amount", as_of=None, lookback=None,
                      count_col: str = "event_count_30d", mean_col: str = "avg_amount_30d",
                      latest_col: str = "latest_event_ts") -> DataFrame:
    """Row count, mean amount and latest event time per entity.

    Without ``as_of`` every row counts.  With ``as_of`` (and optionally
    ``lookback``) only rows with ``ts`` in ``[as_of - lookback, as_of)`` count;
    the bounds are plain comparisons, so they reach the Parquet scan.  The count
    includes NULL amounts; a NULL or NaN mean is reported as 0.0.  NULL keys
    form one group.
    """
    rows = events
    if as_of is not None:
        end = as_utc_timestamp_literal(as_of)
        cond = F.col(ts) < end
        if lookback is not None:
            start_us = F.unix_micros(end) - F.lit(parse_duration_us(lookback))
            cond = cond & (F.col(ts) >= F.timestamp_micros(start_us))
        rows = rows.filter(cond)
    mean = F.avg(amount)
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_col),
                 mean.alias("_mean"),
                 F.max(ts).alias(latest_col))
            .select(key, count_col,
                    F.when(is_finite("_mean"), F.col("_mean")).otherwise(F.lit(0.0)).alias(mean_col),
                    latest_col))


def feature_history_per_event(events: DataFrame, key: str = "customer_id", ts: str = "event_ts",
                              amount: str = "amount", lookback="30 days", bucket_rows: int = 1_000_000,
                              count_col: str = "event_count_30d",
                              mean_col: str = "avg_amount_30d") -> DataFrame:
    """Trailing count and mean per event over ``[ts - lookback, ts]``.

    One row per input row with a key and a time; rows of one key with equal
    time share their features.  A bounded sliding window would re-aggregate
    its whole frame for every row, so time is cut into buckets that divide
    the lookback.  An event's window then consists of its own bucket up to
    the event, whole buckets, and the end of the bucket ``lookback`` earlier,
    whose rows are moved forward into the event's bucket.  Running sums from
    both ends of a bucket give the outer parts, and bucket totals the middle.
    No value is ever subtracted, so an infinite or huge amount has no part
    in windows that do not hold it.

    Buckets are a thirtieth of the lookback wide; a key with more than
    ``bucket_rows`` events in one of them gets buckets up to 64 times as narrow,
    so that its events spread over many tasks.
    """
    look_us = parse_duration_us(lookback)
    widths = [look_us // n for n in (30 * 2**j for j in range(7)) if look_us % n == 0] or [look_us]
    base = (events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .select(key, ts, F.unix_micros(F.col(ts)).alias("_t"), _finite_or_null(amount).alias("_s")))
    # At most one key in every ``bucket_rows`` events is busy, so these fit into every task.
    busy = (base.groupBy(key, F.floor(F.col("_t") / widths[0]).alias("_bucket")).count()
            .filter(F.col("count") > bucket_rows).groupBy(key).agg(F.max("count").alias("_most")))
    halvings = F.coalesce(F.ceil(F.log2(F.col("_most") / bucket_rows)), F.lit(0)).cast("int")
    width = F.get(F.array(*[F.lit(w) for w in widths]), F.least(halvings, F.lit(len(widths) - 1)))
    base = base.join(F.broadcast(busy), key, "left").withColumn("_width", width).drop("_most")

    sums = {"_n": F.lit(1), "_s": F.col("_s"), "_m": F.col("_s").isNotNull().cast("long")}
    moved = base.withColumn(ts, F.lit(None).cast("timestamp")).withColumn("_t", F.col("_t") + look_us)
    rows = (base.withColumn("_moved", F.lit(False)).unionByName(moved.withColumn("_moved", F.lit(True)))
            .withColumn("_start", F.floor(F.col("_t") / F.col("_width")) * F.col("_width")))
    whole = rows.filter(~F.col("_moved")).groupBy(key, "_start").agg(*[F.sum(v).alias(c) for c, v in sums.items()])
    between = Window.partitionBy(key).orderBy("_start").rangeBetween(1 - look_us, -1)
    middle = whole.select(key, "_start", *[F.sum(c).over(between).alias(f"_middle{c}") for c in sums])

    def running(value: Column, is_moved: bool, order: Column) -> Column:
        upto = Window.partitionBy(key, "_start").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(F.when(F.col("_moved") == is_moved, value)).over(upto)

    outer = rows.select(key, ts, "_start", "_moved", *[running(v, False, F.asc("_t")).alias(f"_own{c}") for c, v in sums.items()],
                        *[running(v, True, F.desc("_t")).alias(f"_first{c}") for c, v in sums.items()])
    n, total, m = (sum((F.coalesce(f"{part}{c}", F.lit(0)) for part in ("_first", "_middle")), F.coalesce(f"_own{c}", F.lit(0)))
                   for c in sums)
    return (outer.filter(~F.col("_moved")).join(middle, [key, "_start"])
            .select(key, F.col(ts).alias("feature_ts"), n.cast("long").alias(count_col), F.when(m > 0, total / m).alias(mean_col)))


def by_day(key: str = "customer_id") -> WindowSpec:
    """Each key's days in order, for ``feature_history_daily`` with ``keep_day``."""
    return Window.partitionBy("_hash", key).orderBy("_date")


def daily_activity(events: DataFrame, key: str = "customer_id", ts: str = "event_ts",
                   amount: str = "amount", is_new: Column | None = None) -> DataFrame:
    """Per key and UTC day: rows, new rows, sum and number of finite amounts.

    This is the compact pre-aggregate behind the daily feature versions; it
    has at most one row per key and active day.
    """
    return (events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .groupBy(key, utc_day(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("_n_rows"),
                 F.count_if(F.lit(False) if is_new is None else is_new).alias("_n_new"),
                 F.sum(_finite_or_null(amount)).alias("_sum"),
                 F.count(_finite_or_null(amount)).alias("_n_amt")))


def feature_history_daily(events: DataFrame, key: str = "customer_id", ts: str = "event_ts",
                          amount: str = "amount", lookback="30 days",
                          count_col: str = "event_count_30d", mean_col: str = "avg_amount_30d",
                          keep_day: bool = False, is_new: Column | None = None) -> DataFrame:
    """Daily feature versions: for every key and UTC day with events, one
    version stamped at the midnight ending that day, covering
    ``[stamp - lookback, stamp)``.

    Runs on the per-day pre-aggregate, so each key's window holds at most one
    row per day of history whatever the key's event volume.

    With ``is_new``, a condition that tells new events, only the versions that
    cover one return, and their column ``is_new`` tells days without older events.
    ``keep_day`` adds the day and what ``by_day`` sorts by.
    """
    look_us = parse_duration_us(lookback)
    if look_us % MICROS_PER_DAY:
        raise ValueError("daily versions need a lookback of whole days")
    look_days = look_us // MICROS_PER_DAY
    # Keys often begin alike, which makes them slow to compare, so rows are sorted by a hash first.
    daily = daily_activity(events, key, ts, amount, is_new).withColumns({"_hash": F.hash(key), "_date": F.unix_date("day")})
    w = by_day(key).rangeBetween(-(look_days - 1), 0)
    out = (daily
           .withColumn(count_col, F.sum("_n_rows").over(w))
           .withColumn("_s", F.sum("_sum").over(w))
           .withColumn("_m", F.sum("_n_amt").over(w)))
    if is_new is not None:
        out = out.withColumn("_covers_new", F.sum("_n_new").over(w) > 0).filter("_covers_new")
    return (out
           .select(key, day_end("day").alias("feature_ts"), count_col,
                   F.when(F.col("_m") > 0, F.col("_s") / F.col("_m")).alias(mean_col),
                   *(["day", "_hash", "_date"] if keep_day else []),
                   *([(F.col("_n_new") == F.col("_n_rows")).alias("is_new")] if is_new is not None else [])))


def history_after_withdrawal(events: DataFrame, is_withdrawn: Column, key: str = "customer_id", ts: str = "event_ts",
                             amount: str = "amount", lookback="30 days", count_col: str = "event_count_30d",
                             mean_col: str = "avg_amount_30d") -> DataFrame:
    """The daily feature versions that change when some events are taken back.

    ``events`` holds all events, and ``is_withdrawn`` (never NULL) tells those taken back.  One row
    per version that covers such an event: their number ``n_withdrawn``, ``is_deleted``
    where the version's day has no other event, and else the features over the
    remaining events.
    """
    look_days = parse_duration_us(lookback) // MICROS_PER_DAY
    remaining = events.withColumn(amount, F.when(~is_withdrawn, F.col(amount)))
    w = Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-(look_days - 1), 0)
    versions = daily_activity(remaining, key, ts, amount, is_withdrawn).select(
        key, "day", (F.col("_n_new") == F.col("_n_rows")).alias("is_deleted"), F.sum("_n_new").over(w).alias("n_withdrawn"),
        F.sum(F.col("_n_rows") - F.col("_n_new")).over(w).alias("_n"), F.sum("_sum").over(w).alias("_s"),
        F.sum("_n_amt").over(w).alias("_m"))
    stays = ~F.col("is_deleted")
    return versions.filter("n_withdrawn > 0").select(
        key, day_end("day").alias("feature_ts"), "n_withdrawn", "is_deleted", F.when(stays, F.col("_n")).alias(count_col),
        F.when(stays & (F.col("_m") > 0), F.try_divide("_s", "_m")).alias(mean_col))


def sliding_window_counts(events: DataFrame, key: str = "customer_id", ts: str = "event_ts",
                          amount: str = "amount", size: str = "15 minutes",
                          slide: str = "5 minutes", count_col: str = "events_15m",
                          sum_col: str = "sum_amount_15m") -> DataFrame:
    """Per key and epoch-aligned sliding window ``[s, s + size)``: row count and
    sum of non-NULL amounts (NaN if any is NaN), stamped at the window end.

    The same transform runs on a batch table and on a stream.
    """
    return (events.filter(F.col(ts).isNotNull())
            .groupBy(F.col(key), F.window(F.col(ts), size, slide).alias("_w"))
            .agg(F.count(F.lit(1)).alias(count_col), F.sum(amount).alias(sum_col))
            .select(key, F.col("_w.end").alias("feature_ts"), count_col, sum_col))


def sliding_window_history(events: DataFrame, key: str = "customer_id", ts: str = "event_ts", amount: str = "amount",
                           size: str = "15 minutes", slide: str = "5 minutes", count_col: str = "events_15m",
                           sum_col: str = "sum_amount_15m", rows_per_task: int = 500_000) -> DataFrame:
    """``sliding_window_counts`` over a whole stored table.

    Most windows hold few rows, so combining them before the shuffle would only
    fill the tasks' memory.  Rows are first dealt by key and day, about ``rows_per_task`` to
    a task, and counted there.  Those whose windows began on the day before go to both days."""
    size_us, slide_us = parse_duration_us(size), parse_duration_us(slide)
    if size_us > MICROS_PER_DAY:
        raise ValueError("windows must not be longer than a day")

    def steps(micros: Column, step: int) -> Column:
        return F.floor(micros / F.lit(step))

    rows, t = events.filter(F.col(ts).isNotNull()).select(key, ts, amount), F.unix_micros(ts)
    parts = max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // rows_per_task))
    days = F.array_distinct(F.array(steps(t - size_us, MICROS_PER_DAY), steps(t, MICROS_PER_DAY)))
    starts = F.transform(F.sequence(steps(t - size_us, slide_us) + 1, steps(t, slide_us)), lambda k: k * slide_us)
    # Unlike ``window``, exploding the starts leaves the rows where they were dealt to.
    return (rows.withColumn("_day", F.explode(days)).repartition(parts, key, "_day")
            .withColumn("_start", F.explode(starts)).filter(steps(F.col("_start"), MICROS_PER_DAY) == F.col("_day"))
            .groupBy(key, "_day", "_start").agg(F.count(F.lit(1)).alias(count_col), F.sum(amount).alias(sum_col))
            .select(key, F.timestamp_micros(F.col("_start") + size_us).alias("feature_ts"), count_col, sum_col))
