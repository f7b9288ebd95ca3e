"""Hashes of words and of word sequences, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd, so that its powers keep every bit of a 64-bit word hash in play.
STEP = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """64-bit hashes of words, each computed once; emptied when it grows large."""

    limit = 400_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return words[:0]
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += words[k:k + n] * np.uint64(pow(STEP, k + 1, 1 << 64))
    return mixed(total)


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for short arrays faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def met(with_first: bool):
    """From rows sorted by node and owner, keep those of nodes with several owners;
    the first owner's row only if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            node = np.concatenate([node[-1:], batch.column("node").to_numpy()])
            owner = np.concatenate([first[-1:], batch.column("owner").to_numpy()])
            begins = np.append(True, node[1:] != node[:-1])
            head = np.maximum.accumulate(np.where(begins, np.arange(len(node)), 0))
            first = owner[head]
            keep = owner != first
            if with_first:
                keep[head[keep]] = True
            yield pa.RecordBatch.from_arrays([pa.array(owner[keep]), pa.array(node[keep])], names=["owner", "node"])
    return run
