"""Building blocks the operators share: stored intermediate tables, running
totals that never put a whole group into one task, and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlcycle.session import run_dir

#: A word: a maximal run of characters other than space, tab, line feed,
#: vertical tab, form feed and carriage return.  ``bytes.split()`` cuts UTF-8
#: text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    The written table cuts the lineage: a lost executor costs a reread of
    files, not a second run of everything before.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Let a join send ``df`` to all tasks if it is stored and has at most ``rows``
    narrow rows; else the planner decides, as a rule for a sort-merge join."""
    return F.broadcast(df) if df.count() <= rows else df


def totals_before(df: DataFrame, group: list[str], bucket: str, order: list[str], weight: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of the same group that
    come earlier in the order (bucket, *order).

    ``bucket`` cuts every group into slices small enough for one task.  Slice
    totals are summed first; their running totals, one row per slice, shift
    the running totals inside each slice.  ``group`` and ``bucket`` must not
    hold nulls.
    """
    keys = [*group, bucket]
    earlier = Window.unboundedPreceding, -1
    rows = df.withColumn("_weight", weight.cast("long"))
    slices = rows.groupBy(*keys).agg(F.sum("_weight").alias("_total"))
    shift = slices.select(*keys, F.coalesce(F.sum("_total").over(
        Window.partitionBy(*group).orderBy(bucket).rowsBetween(*earlier)), F.lit(0)).alias("_shift"))
    inside = rows.withColumn("_inside", F.coalesce(F.sum("_weight").over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(*earlier)), F.lit(0)))
    return (inside.join(shift, keys)
            .withColumn(name, F.col("_inside") + F.col("_shift"))
            .drop("_weight", "_inside", "_shift"))


def most_frequent(df: DataFrame, count: str, limit: int) -> DataFrame:
    """The rows with the highest counts, at most ``limit`` of them.

    Counts are grouped into levels an eighth of a doubling wide, and whole
    levels are taken from the top while they fit.  Only the levels' sizes reach
    the driver, so no task has to send its own candidates there."""
    level = F.floor(F.log2(count) * 8)
    sizes = df.where(F.col(count) > 0).groupBy(level.alias("level")).count().collect()
    taken, lowest = 0, None
    for at, size in sorted(sizes, reverse=True):
        taken += size
        if taken > limit:
            break
        lowest = at
    return df.where((F.col(count) > 0) & (level >= lowest) if lowest is not None else F.lit(False))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows (a, b) of node ids.

    Returns (node, component) for every node that has an edge to another one;
    the component is its smallest node.  Self-loops and repeated edges are
    allowed, a null end drops the edge.

    Alternating star contraction: every node hangs its larger neighbours on
    the smallest node it knows, then its smaller ones, until nothing changes.
    The number of rounds grows with the logarithm of the graph's diameter.
    Minima are combined on the mappers and stored, so that joins with a hub's
    many edges can be split at run time.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a is not null and b is not null and u > v").distinct(), "links")
    seal = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seal or now[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seal = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low")), "lows")
        hung = stored(both.where("v > u").join(low, "u")
                      .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "hung")
        low = stored(hung.groupBy("u").agg(F.min("v").alias("low")), "lows")
        links = stored(hung.join(low, "u")
                       .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                 F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
                       .select("e.u", "e.v").where("u > v").distinct(), "links")
