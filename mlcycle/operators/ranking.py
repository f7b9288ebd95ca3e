"""Running totals along an ordered value, per group, without a global sort.

``Window.partitionBy(group).orderBy(value)`` would move a whole group into one
task.  Instead Spark partitions the rows by range of (group, value), totals are
summed per range, a prefix offset is computed over the ranges of each group,
and the running total inside each range is added to its offset.  The ranges only
affect balance; the totals are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlcycle.session import saved


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on columns that may be NULL (NULL matches NULL), keeping one copy of each key."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def quantile_sketches(df: DataFrame, group_cols: list[str], value_col: str, size: int = 4096, parts: int = 64) -> DataFrame:
    """Per group a KLL sketch ``sketch`` of a double column, with a rank error well below 0.1 %.

    The mappers' sketches are merged in ``parts`` tasks per group first, and
    what these give in one, so no task gets them all."""
    first = (df.withColumn("_part", F.spark_partition_id() % parts).groupBy(*group_cols, "_part")
             .agg(F.kll_sketch_agg_double(value_col, size).alias("sketch")))
    return first.groupBy(*group_cols).agg(F.kll_merge_agg_double("sketch").alias("sketch"))


def levels(n: int) -> Column:
    """The ``n`` ranks 1/n, 2/n, ... 1 as an array."""
    return F.lit([k / n for k in range(1, n + 1)])


def bucket_of(value: Column, cuts: Column) -> Column:
    """Number of cut points strictly below the value: non-decreasing in the value."""
    return F.size(F.filter(cuts, lambda c: c < value))


def running_totals(counts: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str]) -> DataFrame:
    """Add ``cum_<c>`` = the sum of ``c`` over rows of the same group with
    ``order_col`` at or below this row's, for a table with one row per group
    and distinct ``order_col`` value.

    The number of ranges follows ``spark.sql.shuffle.partitions`` and adaptive
    execution, so it grows with the data.  The ranges are written once: every
    later step must see the same ones.
    """
    ranged = saved(counts.repartitionByRange(*group_cols, order_col)
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*group_cols, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in sum_cols])
               .select(*group_cols, "_range", *[
                   F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]))
    within = (Window.partitionBy(*group_cols, "_range").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = ranged.select("*", *[F.sum(c).over(within).alias(f"_in_{c}") for c in sum_cols])
    joined = null_safe_join(inner, offsets, group_cols + ["_range"], "left")
    return joined.select(*counts.columns, *[
        (F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols])
