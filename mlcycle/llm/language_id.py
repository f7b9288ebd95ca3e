"""Predict the language of texts by how well each language's byte model compresses them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlcycle.llm.shared import sent_if_small, stored
from mlcycle.llm.wordhash import portions
from mlcycle.sources.tables import read_table

#: The longest context, in bytes.
ORDER = 3
UNKNOWN = "und"


def _lowered(batch: pa.RecordBatch) -> list[bytes]:
    return [(text or "").lower().encode() for text in batch.column("text").to_pylist()]


def _joined(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one byte array, each after ``ORDER`` spaces; the context of
    each byte of text packed into an integer; and where each text begins."""
    pad = b" " * ORDER
    data = np.frombuffer(b"".join(pad + body for body in bodies), np.uint8).astype(np.int32)
    sizes = np.array([len(body) for body in bodies], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    history = (data[:-3] << 16) | (data[1:-2] << 8) | data[2:-1] if len(data) > 3 else data[:0]
    text = np.ones(len(data), bool)
    begins = starts[:-1] + ORDER * np.arange(len(bodies))
    text[(begins[:, None] + np.arange(ORDER)).ravel()] = False
    return data[text], history[text[ORDER:]], starts


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each byte with its context, per language."""
    for batch in portions(batches, "text"):
        languages = np.array(batch.column("lang").to_pylist(), object)
        bodies = _lowered(batch)
        for language in set(languages):
            data, history, _ = _joined([b for b, x in zip(bodies, languages) if x == language])
            grams, counts = np.unique(history.astype(np.int64) << 8 | data, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], names=["lang", "gram", "n"])


class ContextTrees:
    """Frozen byte statistics of several languages over one set of contexts.

    A context state is the longest suffix of the last three bytes that was
    seen often enough.  ``bits[language][state * 256 + byte]`` is the exact
    code length under prediction by partial matching: a byte seen in the
    context codes by its share, another one pays for an escape and then codes
    in the next shorter context, without the bytes ruled out so far, down to
    equal shares for all bytes.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, counts: np.ndarray, most_states: int):
        """``grams``: contexts and next bytes packed to 32 bits; ``counts``: their counts by language."""
        self.languages = languages
        self.contexts: list[tuple[int, np.ndarray]] = []  # (order, kept contexts)
        shares = np.full((1, 256, len(languages)), 1 / 256)
        parents, levels, room = np.zeros(1, np.int64), [], most_states
        for order in range(ORDER + 1):
            if order and not len(before):  # too little text for longer contexts
                break
            mask = (1 << 8 * order) - 1
            context, byte = grams >> 8 & mask, grams & 255
            kept, at, seen = np.unique(context, return_inverse=True, return_counts=True)
            weight = np.bincount(at, counts.sum(1))
            if order:
                enough = np.argsort(-weight, kind="stable")[:room // (ORDER + 1 - order)]
                enough = np.sort(enough[weight[enough] >= 20])
                parent = np.searchsorted(before, kept & (mask >> 8))
                parent = np.where(before[np.minimum(parent, len(before) - 1)] == (kept & (mask >> 8)), parent, -1)
                enough = enough[parent[enough] >= 0]
                parents = parent[enough]
            else:
                enough = np.arange(len(kept))
            place = np.full(len(kept), -1)
            place[enough] = np.arange(len(enough))
            used = place[at] >= 0
            table = np.zeros((len(enough), 256, len(languages)))
            np.add.at(table, (place[at][used], byte[used]), counts[used])
            total, distinct = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
            longer = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, distinct / longer, 1.0)
            shorter = np.where(table > 0, 0, shares[parents])  # what was seen here can't follow an escape
            shares = np.where(table > 0, table / longer, escape * shorter / np.maximum(shorter.sum(1, keepdims=True), 1e-300))
            before = kept[enough]
            self.contexts.append((order, before))
            levels.append(-np.log2(shares).astype(np.float32))
            room -= len(enough)
        bits = np.concatenate(levels)
        self.bits = [np.ascontiguousarray(bits[:, :, k]).ravel() for k in range(len(languages))]
        self._states: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"_states": None}

    @property
    def states(self) -> np.ndarray:
        """The state of every possible three-byte history; built once per worker."""
        if self._states is None:
            kind = np.min_scalar_type(sum(len(contexts) for _, contexts in self.contexts))
            states, first = np.zeros(1 << 8 * ORDER, kind), 0
            for order, contexts in self.contexts:
                if order:
                    by_suffix = states.reshape(-1, 1 << 8 * order)
                    by_suffix[:, contexts] = first + np.arange(len(contexts))
                first += len(contexts)
            self._states = states
        return self._states

    def code_lengths(self, bodies: list[bytes], at_once: int = 1 << 20) -> np.ndarray:
        """Bits per text and language, for about ``at_once`` bytes at a time."""
        part = np.cumsum([0, *map(len, bodies)])[:-1] // at_once
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(bodies)]
        return np.concatenate([self._code_lengths(bodies[a:b]) for a, b in zip(cuts, cuts[1:])])

    def _code_lengths(self, bodies: list[bytes]) -> np.ndarray:
        out = np.zeros((len(bodies), len(self.languages)))
        data, history, starts = _joined(bodies)
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            cells = self.states[history].astype(np.int32) * 256 + data
            for k, bits in enumerate(self.bits):
                out[filled, k] = np.add.reduceat(bits[cells], starts[filled], dtype=np.float64)
        return out


def fit(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        per_language: int = 1_000, most_states: int = 8_192) -> ContextTrees:
    """Learn byte statistics from labelled texts.

    At most ``per_language`` whole texts of each language are read, those with
    the lowest hash of their key; that and ``most_states`` bound the model
    whatever the table's size.  Rows without text or language are left out.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = stored(labelled.select("key", "lang").withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= per_language).select("key").distinct(), "language-samples")
    found = (labelled.join(sent_if_small(chosen), "key", "left_semi").select("lang", "text")
             .mapInArrow(_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    grams, at = np.unique(found["gram"].to_numpy(np.int64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at, np.searchsorted(languages, found["lang"])] = found["n"]
    return ContextTrees(languages, grams, counts, most_states)


def predict(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, from its text alone.

    The language that codes the whole text in the fewest bits wins, the first
    by name in a tie.  Its score is its share of the probability that all
    languages give the text.  A null text and one without a letter are
    ``und`` with score 0, as is every text where no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts, sizes = [], []
            for first in range(0, max(len(texts), 1), 500):  # never a second copy of the whole batch
                bodies = [(t or "").lower().encode() for t in texts.iloc[first:first + 500]]
                parts.append(model.value.code_lengths(bodies))
                sizes += map(len, bodies)
            bits = np.concatenate(parts)
            best = bits.argmin(1)
            least = bits[np.arange(len(best)), best]
            yield pd.DataFrame({"lang_pred": np.array(model.value.languages, object)[best],
                                "score": 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1),
                                "bits_per_byte": least / np.maximum(sizes, 1)})

    worded = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not trees.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_byte": F.lit(0.0)})
    guessed = docs.withColumn("_guess", guess(F.col(text)))
    return guessed.withColumns({
        "lang_pred": F.when(worded, F.col("_guess.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(worded, F.col("_guess.score")).otherwise(0.0),
        "bits_per_byte": F.col("_guess.bits_per_byte")}).drop("_guess")


def third(doc_id: str) -> Column:
    """Which of three folds a document is in."""
    return F.crc32(F.col(doc_id).cast("string")) % 3


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; fold 1 is held out of learning."""
    docs = read_table(spark, base_dir, "documents")
    trees = fit(docs.where(third("doc_id") != 1))
    return predict(docs.select("doc_id", "text"), trees).select(
        "doc_id", (third("doc_id") == 1).alias("held_out"), "lang_pred", "score")
