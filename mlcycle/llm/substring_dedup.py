"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.llm.shared import sent_if_small, stored
from mlcycle.llm.wordhash import WordHashes, met, sequence_hashes, texts
from mlcycle.sources.tables import read_table

#: Words of the short prefixes that suffixes are grouped by first.
PREFIX = 5


def windows(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of ``length`` words and of the short prefix that stands for it.

    Of all runs of ``PREFIX`` words inside a window, the one with the lowest
    hash stands for it.  Equal windows have the same one, and neighbours mostly
    share theirs, so a text has far fewer of them than words.
    """
    if len(words) < length:
        return words[:0], words[:0]
    short = sequence_hashes(words, PREFIX)
    inside = np.lib.stride_tricks.sliding_window_view(short, length - PREFIX + 1)
    return sequence_hashes(words, length), inside.min(1)


def _prefixes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(windows(hashes.of((t or b"").split()), length)[1]) for t in texts(batch, "text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)), pa.array(ids)],
                names=["node", "owner"])
    return run


def _candidates(length: int):
    """Windows of a text whose short prefix another document has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text, nodes in zip(texts(batch, "text"), batch.column("nodes")):
                whole, short = windows(hashes.of(text.split()), length)
                found.append(np.unique(whole[np.isin(short, nodes.values.to_numpy().view(np.uint64))]))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)), pa.array(ids)],
                names=["node", "owner"])
    return run


def _cleaned(length: int, keep_text: bool):
    """Drop the words that repeated windows cover; ``nodes`` is null where there are none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text, nodes in zip(texts(batch, "text"), batch.column("nodes")):
                words = (text or b"").split()
                whole = kept = b" ".join(words)
                removed = 0
                if nodes.is_valid:
                    starts = np.flatnonzero(np.isin(windows(hashes.of(words), length)[0],
                                                    nodes.values.to_numpy().view(np.uint64)))
                    covered = np.zeros(len(words) + 1, np.int64)
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + length, -1)
                    left = np.flatnonzero(np.cumsum(covered)[:-1] == 0)
                    removed, kept = len(words) - len(left), b" ".join([words[k] for k in left])
                rows.append((len(words), removed, hashlib.sha256(kept).hexdigest(), hashlib.sha256(whole).hexdigest(),
                             kept.decode() if keep_text else None))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "whole_sha256", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 13,
                   keep_text: bool = False) -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts in a document with a smaller id.

    The suffixes of all texts form a tree; a node ``length`` words deep that
    several documents reach is a repeat.  Suffixes are first grouped by a short
    prefix, one for several neighbouring positions.  Only where other documents
    share that prefix is it extended to the full length, so most text is never
    moved.  Groups are read as sorted streams, so their size does not matter.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by spaces), and ``kept_text`` if asked for.  Null and blank
    texts have no words.  A row without an id neither loses words nor takes them
    from others; rows that repeat an id take none from each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = rows.where("doc_id is not null and text is not null")

    def grouped(nodes: DataFrame, with_first: bool) -> DataFrame:
        return (nodes.repartition("node").sortWithinPartitions("node", "owner")
                .mapInArrow(met(with_first), "owner long, node long")
                .groupBy(F.col("owner").alias("doc_id")).agg(F.collect_set("node").alias("nodes")))

    short = grouped(named.mapInArrow(_prefixes(length), "node long, owner long"), True)
    short = stored(short, "shared-prefixes")
    suspects = stored(named.join(sent_if_small(short.select("doc_id")), "doc_id", "left_semi").join(short, "doc_id"),
                      "repeat-suspects")
    repeated = grouped(suspects.mapInArrow(_candidates(length), "node long, owner long"), False)
    form = "doc_id long, n_words long, n_removed long, kept_sha256 string, whole_sha256 string, kept_text string"
    repeated = stored(repeated, "repeated-windows")
    cut = (suspects.drop("nodes").join(sent_if_small(repeated.select("doc_id")), "doc_id", "left_semi")
           .join(repeated, "doc_id").mapInArrow(_cleaned(length, keep_text), form)
           .dropDuplicates(["doc_id", "whole_sha256"]))
    whole = rows.withColumn("nodes", F.lit(None).cast("array<long>")).mapInArrow(_cleaned(length, keep_text), form)
    columns = ["n_removed", "kept_sha256", *["kept_text"] * keep_text]
    return (whole.join(cut.select("doc_id", "whole_sha256", *[F.col(c).alias(f"cut_{c}") for c in columns]),
                       ["doc_id", "whole_sha256"], "left")
            .select("doc_id", "n_words", *[F.coalesce(f"cut_{c}", c).alias(c) for c in columns]))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeats(read_table(spark, base_dir, "documents"))
