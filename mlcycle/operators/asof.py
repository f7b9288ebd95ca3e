"""Point-in-time (as-of) joins and newest-row selection.

An as-of join attaches to each left row the newest right row of the same key
whose time is at or before (or strictly before) the left row's time.  A plain
range join would emit every earlier version per row and then rank them, which
grows with the square of a key's history.  Here both sides are unioned and
one running ``last(struct)`` window picks the version, so the work is linear.

To keep a very frequent key from landing in one task, the window runs per
``(key, time bucket)``.  Versions from earlier buckets reach a row through a
compact carry-forward table with one row per key and active bucket.

A history that many joins read can be stored once in the layout that they need
(``store_history``).  They then move only their left rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.functions.columns import parse_duration_us
from mlcycle.session import run_dir

_V = "_asof_version"


def _versions(history: DataFrame, key: str, ts: str, values: list[str], bucket_us: int) -> DataFrame:
    """A history's rows with a key and a time, as key, time, time bucket and version."""
    return (history.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_t"),
                    F.struct(F.col(ts).alias("_vts"), *[F.col(v) for v in values]).alias(_V))
            .withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us))))


def _newest(versions: DataFrame) -> DataFrame:
    """The newest version of each key and time bucket."""
    return versions.groupBy("_k", "_bucket").agg(F.max_by(_V, "_t").alias(_V))


@dataclass(frozen=True)
class StoredHistory:
    """Two bucketed tables of one history: all versions, dealt by key and time
    bucket, and the newest version of each of these, dealt by key."""

    spark: SparkSession
    name: str
    time_bucket: str
    parts: int

    @property
    def versions(self) -> DataFrame:
        return self.spark.table(f"{self.name}_versions")

    @property
    def newest(self) -> DataFrame:
        return self.spark.table(f"{self.name}_newest")


def store_history(history: DataFrame, name: str, *, key: str, ts: str, values: list[str],
                  time_bucket: str = "1 hour", parts: int | None = None) -> StoredHistory:
    """Store a feature history for repeated as-of joins, or return it if ``name`` is stored.

    ``parts`` is the number of buckets, by default ``spark.sql.shuffle.partitions``;
    it belongs to the tables' names, as does the time bucket.
    """
    spark = history.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_us = parse_duration_us(time_bucket)
    stored = StoredHistory(spark, f"{name}_{bucket_us}_{parts}", time_bucket, parts)

    def write(df: DataFrame, table: str, *by: str) -> None:
        if not spark.catalog.tableExists(table):
            (df.repartition(parts, *by).write.bucketBy(parts, *by).option("path", run_dir(spark, "history"))
             .format("parquet").saveAsTable(table))

    write(_versions(history, key, ts, values, bucket_us), f"{stored.name}_versions", "_k", "_bucket")
    write(_newest(stored.versions), f"{stored.name}_newest", "_k")
    return stored


def asof_join(left: DataFrame, right: DataFrame | StoredHistory, *, key: str, left_ts: str, right_ts: str | None = None,
              values: list[str], inclusive: bool = True, max_age=None,
              version_ts_as: str | None = None, age_seconds_as: str | None = None,
              time_bucket="1 hour") -> DataFrame:
    """Left as-of join.

    Every ``left`` row is kept once (repeats included) with ``values`` taken
    together from one ``right`` row of the same ``key`` with the greatest
    ``right_ts`` that is ``<= left_ts`` (``<`` when ``inclusive`` is false).
    The values are taken whole even when NULL, never filled from older
    versions.  Right rows with a NULL key or time are ignored; a left row with
    a NULL key or time, or no match, gets NULL values.  With ``max_age`` a
    version older than ``left_ts - max_age`` counts as no match.
    ``version_ts_as`` returns the chosen version's time and ``age_seconds_as``
    its age in whole seconds.

    A ``StoredHistory`` on the right brings its own times and time bucket, and is
    read where it lies: only ``left`` and one row per key and active bucket move.
    """
    is_stored = isinstance(right, StoredHistory)
    bucket_us = parse_duration_us(right.time_bucket if is_stored else time_bucket)
    left_cols = left.columns
    for c in [key, left_ts]:
        if c not in left_cols:
            raise ValueError(f"left side lacks {c}")
    clash = [c for c in values if c in left_cols]
    if clash:
        raise ValueError(f"value columns already on the left: {clash}")

    # Sort key within equal times: versions first for an inclusive match,
    # left rows first for a strict one.
    right_side, left_side = (0, 1) if inclusive else (1, 0)

    hist = right.versions if is_stored else _versions(right, key, right_ts, values, bucket_us)
    newest = right.newest if is_stored else _newest(hist)

    valid = F.col(key).isNotNull() & F.col(left_ts).isNotNull()
    lrows = (left.filter(valid)
             .select(F.col(key).alias("_k"),
                     F.unix_micros(F.col(left_ts)).alias("_t"),
                     F.lit(left_side).alias("_side"),
                     F.lit(None).cast(hist.schema[_V].dataType).alias(_V),
                     F.struct(*[F.col(c) for c in left_cols]).alias("_row")))
    lrows = lrows.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_us)))

    if is_stored:  # dealt like the stored versions, which then stay in place
        lrows = lrows.repartition(right.parts, "_k", "_bucket")
    unioned = lrows.unionByName(hist.withColumn("_side", F.lit(right_side)).withColumn(
        "_row", F.lit(None).cast(lrows.schema["_row"].dataType)))
    w = (Window.partitionBy("_k", "_bucket").orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_bucket = (unioned.withColumn("_here", F.last(_V, ignorenulls=True).over(w))
                 .filter(F.col("_side") == left_side)
                 .select("_k", "_bucket", "_t", "_here", "_row"))

    # Newest version of each (key, bucket), then carried forward to the
    # buckets that hold left rows.  One row per key and active bucket.
    left_buckets = (lrows.select("_k", "_bucket").distinct()
                    .withColumn(_V, F.lit(None).cast(hist.schema[_V].dataType))
                    .withColumn("_is_left", F.lit(1)))
    if is_stored:
        left_buckets = left_buckets.repartition(right.parts, "_k")
    wk = (Window.partitionBy("_k").orderBy("_bucket", F.col("_is_left").desc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (left_buckets.unionByName(newest.withColumn("_is_left", F.lit(0)))
               .withColumn("_before", F.last(_V, ignorenulls=True).over(wk))
               .filter(F.col("_is_left") == 1)
               .select("_k", "_bucket", "_before"))

    matched = (in_bucket.join(carried, ["_k", "_bucket"], "left")
               .withColumn(_V, F.coalesce("_here", "_before")))
    if max_age is not None:
        age_us = parse_duration_us(max_age)
        too_old = F.col("_t") - F.unix_micros(F.col(f"{_V}._vts")) > F.lit(age_us)
        matched = matched.withColumn(_V, F.when(too_old, F.lit(None)).otherwise(F.col(_V)))

    extra = []
    if version_ts_as:
        extra.append(F.col(f"{_V}._vts").alias(version_ts_as))
    if age_seconds_as:
        extra.append(F.floor((F.col("_t") - F.unix_micros(F.col(f"{_V}._vts"))) / F.lit(1_000_000))
                     .cast("long").alias(age_seconds_as))
    out_cols = [F.col(f"_row.{c}").alias(c) for c in left_cols] + extra + \
        [F.col(f"{_V}.{v}").alias(v) for v in values]
    found = matched.select(*out_cols)

    value_types = {f.name: f.dataType for f in hist.schema[_V].dataType}
    missing = left.filter(~valid).select(
        *[F.col(c) for c in left_cols],
        *([F.lit(None).cast("timestamp").alias(version_ts_as)] if version_ts_as else []),
        *([F.lit(None).cast("long").alias(age_seconds_as)] if age_seconds_as else []),
        *[F.lit(None).cast(value_types[v]).alias(v) for v in values])
    return found.unionByName(missing)


def latest_row_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """The newest whole row of each key (NULL keys form one group).

    A row with a NULL time is chosen only when its group has no other.  This
    is an arg-max aggregate, so it combines partially on every mapper and a
    very frequent key costs no more than any other.
    """
    cols = df.columns
    order = F.struct(F.col(ts).isNotNull(), F.col(ts))
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def serving_snapshot(history: DataFrame, as_of_col, key: str = "customer_id",
                     ts: str = "feature_ts", values=("event_count_30d", "avg_amount_30d"),
                     snapshot_col: str = "snapshot_ts") -> DataFrame:
    """One current row per key as of an instant: the values of the newest
    version at or before ``as_of_col`` (a timestamp Column), with its time and
    the snapshot instant."""
    return (history.filter(F.col(key).isNotNull() & (F.col(ts) <= as_of_col))
            .groupBy(key)
            .agg(F.max_by(F.struct(F.col(ts), *[F.col(v) for v in values]), F.col(ts)).alias("_r"))
            .select(key, F.col(f"_r.{ts}").alias(ts), *[F.col(f"_r.{v}").alias(v) for v in values],
                    as_of_col.alias(snapshot_col)))
