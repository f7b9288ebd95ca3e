"""Mine hard negatives: vectors of other labels that lie close to an anchor, but below its positives."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.llm.shared import stored
from mlcycle.sources.tables import read_table

#: Vectors that one task holds sorted lists of, and anchors that it searches for.
SHARD, ANCHORS = 65_536, 4_096


class SortedLists:
    """Whole-number vectors with the order of their rows in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)  # rows in the order of ids, so that the lower row wins a tie
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], np.ascontiguousarray(vectors[by_id])
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)

    def best(self, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]], k: int,
             first: int = 16) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window of scores (lowest, highest), its first ``k`` rows that fit, with their scores.

        Threshold algorithm: the lists of all dimensions are read side by side,
        from the end that gives this anchor high scores, and every row met for
        the first time is looked up and scored in full.  No unread row can
        score more than the values reached in the lists allow.  Reading stops
        when that threshold is strictly below the k-th score of every window,
        or below the window.
        """
        used = np.flatnonzero(anchor)
        falling = anchor[used] > 0
        size, met = len(self.ids), np.zeros(len(self.ids), bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, first
        while True:
            if len(used):
                end = min(depth + step, size)
                new = np.zeros(size, bool)
                for dimension, down in zip(used, falling):
                    new[self.lists[dimension, size - end:size - depth] if down else self.lists[dimension, depth:end]] = True
                new &= ~met
                last = self.lists[used, np.where(falling, size - end, end - 1)]
                threshold = int(self.vectors[last, used] @ anchor[used])
            else:  # every score is zero
                end, new, threshold = size, ~met, 0
            met |= new
            fresh = np.flatnonzero(new & fits)
            rows, scores = np.append(rows, fresh), np.append(scores, self.vectors[fresh] @ anchor)
            depth, step = end, step * 2
            found, done = [], True
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    least = np.partition(scores[inside], -k)[-k]
                    inside = inside[scores[inside] >= least]
                order = inside[np.lexsort((rows[inside], -scores[inside]))][:k]
                found.append((rows[order], scores[order]))
                bound = max(low, scores[order[-1]]) if len(order) == k else low
                done &= low > high or threshold < bound
            if done or depth >= size or met.all():
                return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _search(k: int, same_label: bool):
    """Search one shard for some anchors: rows of the anchor's label, or of others."""
    def run(shard: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(anchors):
            lists = SortedLists(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"]))
            for anchor, label, vector, windows in zip(anchors["anchor_id"], anchors["anchor_label"],
                                                      _matrix(anchors["anchor"]), anchors["windows"]):
                fits = (lists.labels == label) == same_label
                fits[lists.ids == anchor] = False
                for at, (rows, scores) in enumerate(lists.best(vector, fits, [(w["low"], w["high"]) for w in windows], k)):
                    out.append(pd.DataFrame({"anchor_id": anchor, "window": at, "vec_id": lists.ids[rows], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})
    return run


def _first(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, shards: int, blocks: int) -> DataFrame:
    """The first ``k`` rows of every anchor's windows over all shards, with their ``rank``."""
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int, by: str) -> Column:
        return F.pmod(F.xxhash64(by), F.lit(n)).cast("int")

    one = rows.withColumn("shard", one_of(shards, "vec_id")).withColumn("block", every(blocks))
    other = anchors.withColumn("block", one_of(blocks, "anchor_id")).withColumn("shard", every(shards))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return (one.groupBy("shard", "block").cogroup(other.groupBy("shard", "block"))
            .applyInPandas(_search(k, same_label), "anchor_id long, window int, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, scale: int = 256,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives, find the closest rows of other labels below the positive.

    Components become ``floor(scale * x)``, and a score is the whole-number
    inner product with the anchor; higher ones come first, then smaller ids.
    Positives are an anchor's first rows of its own label.  A negative's score
    is between ``least_percent`` and ``most_percent`` of the positive's.

    All rows are searched: they lie in shards with sorted lists, each asked by
    all anchors in blocks.  ``is_anchor`` may use ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id or label,
    without a vector or with a null or non-finite component take no part, nor
    do vectors not as long as most.  Of rows that repeat an id, the one with
    the smallest label and vector counts.  Scores must fit into 64 bits.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("int").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                      & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    rows = stored(rows.where(F.size("vector") == (usual[0] if usual else 0)).groupBy("vec_id")
                  .agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("vec_id", "row.*"), "whole-vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                                           F.col("vector").alias("anchor"))
    shards, blocks = rows.count() // SHARD + 1, anchors.count() // ANCHORS + 1

    all_scores = F.array(F.struct(F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("high")))
    close = stored(_first(rows, anchors.withColumn("windows", all_scores), positives, True, shards, blocks)
                   .select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                   "positives")
    score = "cast(positive_score as decimal(20,0))"
    window = F.expr(f"""struct(rank, cast(ceil({least_percent} * {score} / 100) as long) as low,
                               cast(floor({most_percent} * {score} / 100) as long) as high)""")
    windows = close.groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    return (_first(rows, anchors.join(windows, "anchor_id"), negatives, False, shards, blocks)
            .withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
            .join(close.withColumn("window", F.col("rank") - 1).drop("rank"), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, against all embeddings.

    A seventh of the labels is moved on by one first, so that close vectors
    with another label exist."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(read_table(spark, base_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
