"""Near-duplicate documents: a Jaccard self-join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.llm.shared import connected_components, most_frequent, sent_if_small, stored
from mlcycle.llm.wordhash import WordHashes, distinct, met, sequence_hashes, texts
from mlcycle.sources.tables import read_table

#: Repeated shingles that are sent to all tasks, at most: 16 bytes each.
MOST_REPEATED = 1_000_000
#: Shingles that one search task holds.
BLOCK = 2_000_000


def shingle_set(text: bytes | None, hashes: WordHashes, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``length`` lower-case words.
    A shorter text is one shingle; one without words has none."""
    words = hashes.of((text or b"").lower().split())
    if 0 < len(words) < length:
        return sequence_hashes(words, len(words))
    return distinct(sequence_hashes(words, length))


def set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def needed(size, percent: int):
    """The least overlap of a set with one no larger at this similarity."""
    return -(-percent * size // 100)


def spare(size):
    """How many shingles beyond the necessary ones a set shows in the search for company."""
    return size // 10


def _summaries(length: int):
    """Per document its set's size and key, and per batch the shingles that several sets share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, sets = [], [], {}
            for text in texts(batch, "text"):
                found = shingle_set(text, hashes, length)
                sizes.append(len(found))
                keys.append(key := set_key(found))
                sets.setdefault(key, found)
            shared, times = np.unique(np.concatenate([*sets.values(), np.empty(0, np.uint64)]), return_counts=True)
            shared, times = shared[times > 1].view(np.int64), times[times > 1]
            rest = len(shared)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(rest, pa.int64())]),
                pa.array(np.concatenate([np.array(sizes, np.int64), np.zeros(rest, np.int64)])),
                pa.array(np.concatenate([np.array(keys, np.int64), shared])),
                pa.array(np.concatenate([np.zeros(len(sizes), np.int64), times]))],
                names=["doc_id", "n_shingles", "key", "times"])
    return run


def _rare_shingles(length: int, percent: int, common):
    """Per distinct set, its rarest shingles: so many that similar sets share more than ``spare`` of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (shared, times) = WordHashes(), common.value
        for batch in batches:
            seen, rows, owners = set(), [], []
            for text in texts(batch, "text"):
                found = shingle_set(text, hashes, length)
                key = set_key(found)
                if not len(found) or key in seen:
                    continue
                seen.add(key)
                count = min(len(found), len(found) - needed(len(found), percent) + 1 + spare(len(found)))
                at = np.searchsorted(shared, found)
                at[at == len(shared)] = 0
                often = np.where(shared[at] == found, times[at], 0) if len(shared) else np.zeros(len(found), np.int64)
                rows.append(found[np.argsort(often, kind="stable")[:count]])
                owners.append(np.full(count, key, np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows).view(np.int64)),
                                                  pa.array(np.concatenate(owners))], names=["node", "owner"])
    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, hashes, length).tobytes() for text in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("key"), pa.array(sets, pa.binary())],
                                             names=["family", "key", "shingles"])
    return run


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the first one of its component of similar sets.

    T-occurrence search: a set asks which earlier, smaller ones occur often
    enough in the inverted lists of its shingles.  The longest lists are put
    aside; the short ones are merged, and only sets found there often enough
    are probed for in the long lists by binary search.  Sets already known to
    be connected are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    n, sizes = len(sets), sizes[order]
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    entries = np.sort(codes.astype(np.int64) * n + np.repeat(np.arange(n), sizes))  # (list, set), sorted
    members, ends = entries % n, np.cumsum(np.bincount(codes))
    lengths = np.diff(ends, prepend=0)
    label = np.arange(n)
    for q in range(1, n):
        lists = codes[starts[q]:starts[q + 1]]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        if lengths[lists[-1]] == 1:
            continue
        least = needed(sizes[q], percent)
        aside = min(least - 1, int(least / (0.0085 * np.log2(lengths[lists[-1]]) + 1)))
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        short = short[lengths[short] > 1]
        if not len(short):
            continue
        spans = lengths[short]
        at = np.arange(spans.sum()) + np.repeat(ends[short] - np.cumsum(spans), spans)
        hits = np.bincount(members[at], minlength=n)[:q]
        left = np.flatnonzero((hits >= least - aside) & (sizes[:q] >= needed(sizes[q], percent)))
        for first in (True, False):  # the best set of each component, then all others of those not linked yet
            left = left[label[left] != label[q]]
            if not len(left):
                break
            tried = left
            if first:
                by_hits = left[np.argsort(-hits[left], kind="stable")]
                tried = by_hits[np.unique(label[by_hits], return_index=True)[1]]
            wanted = long[:, None].astype(np.int64) * n + tried
            place = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            overlap = hits[tried] + (entries[place] == wanted).sum(0)
            linked = tried[100 * overlap >= percent * (sizes[q] + sizes[tried] - overlap)]
            if len(linked):
                joined = np.unique(np.append(label[linked], label[q]))
                label[np.isin(label, joined)] = joined[0]
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _search(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        label = similar_sets([np.frombuffer(x, np.uint64) for x in group["shingles"]], percent)
        found = np.flatnonzero(label != np.arange(len(label)))
        keys = group["key"].to_numpy()
        return pd.DataFrame({"a": keys[found], "b": keys[label[found]]})
    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Put documents whose word-shingle sets are similar into one component.

    Two documents link when their sets' Jaccard similarity reaches ``percent``;
    no such pair is missed.  Equal sets are treated as one.  Similar sets share
    a tenth of their size among their rarest shingles, so sets that share fewer
    with all others together cannot link.  Of what a remaining set shares, its most
    shared shingles are left out, so that a common phrase does not tie
    unlike texts together.  The lists of the others by
    shingle give families, and a search task gets some whole families, or a
    pair of blocks of a large one.  What counts as rare follows
    from repeated shingles counted over all documents; it changes the work, not
    the result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  Null, empty and blank texts have no shingles and link
    with nothing.  Rows that repeat an id are further documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stored(rows.mapInArrow(_summaries(words), "doc_id long, n_shingles long, key long, times long"),
                   "shingle-sets")
    sets = found.where("times = 0").select("doc_id", "n_shingles", "key")
    repeated = stored(found.where("times > 0").groupBy("key").agg(F.sum("times").alias("times")), "repeated-shingles")
    often = most_frequent(repeated, "times", MOST_REPEATED).toArrow()
    keys = often["key"].to_numpy().view(np.uint64)
    by_key = np.argsort(keys)
    common = spark.sparkContext.broadcast((keys[by_key], often["times"].to_numpy()[by_key]))

    lists = (rows.select("text").mapInArrow(_rare_shingles(words, percent, common), "node long, owner long")
             .repartition("node").sortWithinPartitions("node", "owner"))
    shared = stored(lists.mapInArrow(met(True), "owner long, node long"), "shared-shingles")
    # Of the shingles that similar sets share here, at least ``least``, the rarest one is never among a set's most shared.
    least = F.expr(f"ceil({percent} * n_shingles / 100) div 10") + 1
    sizes = sets.groupBy(F.col("key").alias("owner")).agg(F.first("n_shingles").alias("n_shingles"))
    most_shared_first = Window.partitionBy("owner").orderBy(F.desc("times"), "node")
    rarest = (shared.withColumn("times", F.count("*").over(Window.partitionBy("node"))).join(sizes, "owner")
              .withColumn("place", F.dense_rank().over(most_shared_first)).where(F.col("place") >= least))
    stars = rarest.select(F.col("owner").alias("a"), F.min("owner").over(
        Window.partitionBy("node")).alias("b")).where("a != b").distinct()
    families = connected_components(stars).withColumnRenamed("component", "family")
    one = (sets.join(families.withColumnRenamed("node", "key"), "key").groupBy("key", "family")
           .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    members = stored(one, "family-members")
    bodies = (rows.join(sent_if_small(members.select("doc_id", "key", "family")), "doc_id").select("family", "key", "text")
              .mapInArrow(_sets(words), "family long, key long, shingles binary"))

    total, = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    # At most one family in every ``BLOCK`` shingles is large, so these fit into every task.
    large = (members.groupBy("family").agg(F.sum("n_shingles").alias("size")).where(F.col("size") > BLOCK)
             .select("family", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j")))
    tasks = (bodies.join(F.broadcast(large), "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
             .withColumn("block", block)
             .withColumn("bin", F.when(F.col("blocks") > 1, F.col("family"))
                         .otherwise(F.pmod(F.xxhash64("family"), F.lit(2 * total // BLOCK + 1))))
             .withColumn("pair", F.explode(pairs)))
    edges = (tasks.groupBy("bin", F.col("blocks") > 1, "pair").applyInPandas(_search(percent), "a long, b long"))

    classes = connected_components(edges).withColumnRenamed("node", "key")
    lowest = Window.partitionBy("component")
    ids = stored(sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
                 .join(classes, "key", "left").where("n > 1 or component is not null")
                 .withColumn("component", F.coalesce("component", "key"))
                 .select("key", F.min("id").over(lowest).alias("component_id")), "shingle-components")
    return (sets.withColumn("key", F.when(F.col("n_shingles") > 0, F.col("key"))).join(ids, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its component of near-duplicate texts."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
