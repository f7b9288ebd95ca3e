"""Frequency-ordered category index and one-hot encoding as DataFrames.

The same ordering as MLlib's ``StringIndexer(stringOrderType="frequencyDesc")``:
falling row count, ties in ascending code-point order; NULL and unseen values
share the extra index ``k``.  Expressing it as an aggregate plus a join lets
the encoding be fitted on one table and applied to another inside SQL plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_index(df: DataFrame, col: str, index_col: str = "region_index") -> DataFrame:
    """One row per distinct non-NULL value: the value and its index.

    The ordering window runs over the distinct values only (one row per
    category), after a partial aggregation of the rows.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("_n").desc(), F.col(col).asc())
    return counts.select(col, (F.row_number().over(w) - 1).cast("int").alias(index_col))


def encode(df: DataFrame, index: DataFrame, col: str, index_col: str = "region_index",
           one_hot_col: str | None = "one_hot") -> DataFrame:
    """Add the index (``k`` for NULL or unseen values) and optionally a one-hot
    array of ``k`` doubles, all zeros for index ``k``.  ``index`` is the
    output of ``frequency_index``: one small row per category."""
    k = index.select(F.count(F.lit(1)).cast("int")).scalar()
    idx = index.select(F.col(index.columns[0]).alias("_cat"), F.col(index.columns[1]).alias("_idx"))
    out = (df.join(idx, F.col(col) == F.col("_cat"), "left")
           .drop("_cat")
           .withColumn("_k", k)
           .withColumn(index_col, F.coalesce(F.col("_idx"), F.col("_k")))
           .drop("_idx"))
    if one_hot_col:
        hot = F.transform(F.array_repeat(F.lit(0.0), F.col("_k")),
                          lambda v, i: F.when(i == F.col(index_col), F.lit(1.0)).otherwise(v))
        out = out.withColumn(one_hot_col, hot)
    return out.drop("_k")
