"""Area under the ROC curve per group, exact or from a down-sampled curve.

``auc = sum over positives of (negatives scored lower + half the negatives
scored equal) / (positives * negatives)``, which is the rank-sum statistic.
Rows are first reduced to one row per group and distinct score with positive
and negative counts, so repeated scores cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlcycle.functions.columns import is_finite
from mlcycle.operators.ranking import bucket_of, levels, null_safe_join, quantile_sketches, running_totals


def _score_counts(scored: DataFrame, group_cols: list[str], score: str, label: str, weight: str | None = None) -> DataFrame:
    rows = scored.filter(F.col(label).isNotNull() & is_finite(score))
    times = F.col(weight).cast("long") if weight else F.lit(1)
    return rows.groupBy(*group_cols, F.col(score).cast("double").alias("_s")).agg(
        *[F.sum(F.when(F.col(label) == value, times).otherwise(0)).alias(name) for value, name in ((1, "pos"), (0, "neg"))])


def _auc_from_running(run: DataFrame, group_cols: list[str]) -> DataFrame:
    # cum_neg includes this score's negatives; those below are cum_neg - neg.
    # Pairs are counted as doubles: their number outgrows a long at a few billion rows.
    contrib = F.col("pos").cast("double") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / F.lit(2.0))
    agg = run.groupBy(*group_cols).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                       F.sum(contrib).alias("_num"))
    return agg.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def exact_auc(scored: DataFrame, group_cols: list[str], score: str = "score", label: str = "label",
              weight: str | None = None) -> DataFrame:
    """Exact AUC per group over rows with a label and a finite score:
    ``n_pos``, ``n_neg``, ``auc`` (NULL when a class is missing).  ``weight``
    names a column that tells how many equal rows a row stands for."""
    counts = _score_counts(scored, group_cols, score, label, weight)
    run = running_totals(counts, group_cols, "_s", ["neg"])
    return _auc_from_running(run, group_cols)


def binned_auc(scored: DataFrame, group_cols: list[str], score: str = "score", label: str = "label",
               num_bins: int = 1000) -> DataFrame:
    """AUC of a ROC curve down-sampled to about ``num_bins`` points per group.

    Scores are cut at approximate quantiles of the rows, so a frequent score
    gets a bin of its own, and every bin is treated as one
    tied score, so each group's curve has at most ``num_bins`` points and the
    final ordering runs over that many rows only.  The error is at most the
    largest bin's share of pairs, about ``1 / num_bins``.
    """
    counts = _score_counts(scored, group_cols, score, label)
    rows = scored.filter(F.col(label).isNotNull() & is_finite(score)).withColumn("_s", F.col(score).cast("double"))
    cuts = quantile_sketches(rows, group_cols, "_s").select(
        *group_cols, F.array_distinct(F.kll_sketch_get_quantile_double("sketch", levels(num_bins))).alias("_cuts"))
    binned = (null_safe_join(counts, cuts, group_cols, "left")
              .withColumn("_bin", bucket_of(F.col("_s"), F.col("_cuts")))
              .groupBy(*group_cols, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    w = (Window.partitionBy(*group_cols).orderBy("_bin") if group_cols else Window.orderBy("_bin")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = binned.withColumn("cum_neg", F.sum("neg").over(w))
    return _auc_from_running(run, group_cols)
