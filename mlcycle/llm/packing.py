"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.llm.shared import stored, totals_before
from mlcycle.llm.wordhash import portions
from mlcycle.sources.tables import read_table

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's pattern engine runs out of stack on longer runs of white space.
LONG_BLANKS = re.compile(r"\s{1000}")
#: Pieces that one task ranks at a time.
SLICE = 65_536


@lru_cache(maxsize=1)
def encoder(folder: str):
    """A function from text to token ids for ``byte_bpe_50k`` in ``folder``.

    The same vocabulary comes as a rank file, which encodes four times as fast
    with identical ids; the full tokenizer takes the texts that cannot be
    split there or that hold one of its special tokens."""
    import tiktoken
    from tokenizers import Tokenizer
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    special = [token.content for token in full.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special) or LONG_BLANKS.search(text):
            return np.array(full.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(fast.encode_ordinary(text), "<u4")
    return encode


def _pieces(folder: str, capacity: int, end_id: int, keep_ids: bool):
    """Tokenise texts and cut those over ``capacity``: the first piece takes the remainder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        for batch in portions(batches, "text", 1 << 21):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()),
                                 part if keep_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                                          pa.list_(pa.int32())))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def fit_patterns(counts: np.ndarray, rounds: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Choose how often to use which pattern of lengths; ``counts[n]`` pieces have length n.

    All patterns of one to three present lengths that fill a sequence exactly
    are enumerated.  Repeat counts that reproduce the histogram in the least
    squares sense are fitted with multiplicative updates, which keep them from
    going below zero, and rounded down.  Pieces left over are packed longest
    first, each time adding the longest piece that still fits, in bulk for
    equal choices.  Work depends on the sequence length only, not on the
    number of pieces.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    chosen = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    a, b = np.meshgrid(np.arange(capacity), np.arange(capacity), indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & (left[a] > 0) & (left[b] > 0)
    fits[fits] &= (left[c[fits]] > 0) | (c[fits] == 0)
    patterns = np.stack([a[fits], b[fits], c[fits]], 1)
    if len(patterns):
        goal = left.astype(float)
        repeats = np.full(len(patterns), goal.sum() / len(patterns) / 3)
        upper = goal[patterns].sum(1)
        for _ in range(rounds):
            made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), capacity + 1)
            made[0] = 0
            repeats *= upper / np.maximum(made[patterns].sum(1), 1e-9)
        for k in np.argsort(-repeats):
            if repeats[k] < 1:
                break
            lengths = tuple(int(n) for n in patterns[k] if n)
            times = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times:
                chosen.append((lengths, times))
                left[list(set(lengths))] -= [times * lengths.count(n) for n in set(lengths)]
    while left.any():
        room, lengths, rest = capacity, [], left.copy()
        while len(fitting := np.flatnonzero(rest[:room + 1])):
            longest = int(fitting[-1])
            partner = room - longest
            if lengths and partner and rest[partner] == 0 and len(fitting) > 1:  # two pieces that fill the room exactly
                pairs = fitting[(rest[room - fitting] > (fitting * 2 == room)) & (fitting < room)]
                longest = int(pairs[-1]) if len(pairs) else longest
            lengths.append(longest)
            rest[longest] -= 1
            room -= longest
        kinds = {n: lengths.count(n) for n in lengths}
        times = min(int(left[n]) // k for n, k in kinds.items())
        chosen.append((tuple(lengths), times))
        for n, k in kinds.items():
            left[n] -= times * k
    return chosen


def _places(chosen: list[tuple[tuple[int, ...], int]]):
    """For each run of equal-length pieces in rank order: where it begins, its first sequence and its offset."""
    runs, used, sequence = [], {}, 0
    for lengths, times in chosen:
        offset = 0
        for n in lengths:
            runs.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    runs.sort()
    return tuple(np.array(column, np.int64) for column in zip(*runs)) or (np.empty(0, np.int64),) * 4


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 2,
         tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, using few sequences.

    A document is its text's token ids and then ``end_id``; only longer ones
    are cut.  The histogram of piece lengths, at most ``capacity`` numbers,
    decides which patterns of lengths are used how often (``fit_patterns``);
    the r-th piece of a length takes the r-th place for that length.

    Returns per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``, and ``ids`` if asked for.  A
    null or empty text is one piece with the end id.  Rows that repeat an id
    are placed one by one.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = stored(rows.mapInArrow(
        _pieces(folder, capacity, end_id, keep_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"), "pieces")
    if not keep_ids:
        pieces = pieces.drop("ids")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    places = spark.sparkContext.broadcast(_places(fit_patterns(counts)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, begins, sequences, offsets = places.value
        by_length = np.searchsorted(lengths * (1 << 44) + begins, length.to_numpy() * (1 << 44) + rank.to_numpy(),
                                    side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[by_length] + rank.to_numpy() - begins[by_length],
                             "offset": offsets[by_length]})

    ranked = totals_before(
        pieces.withColumn("order", F.xxhash64("doc_id", "piece"))
        .withColumn("slice", F.pmod("order", F.lit(int(counts.sum()) // SLICE + 1))),
        ["length"], "slice", ["order", "doc_id", "ids_crc32"], F.lit(1), "rank")
    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    return pack(read_table(spark, base_dir, "documents"))
