"""Encode texts with a byte-pair vocabulary through a table of distinct words, and decode them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.llm.shared import stored
from mlcycle.llm.wordhash import portions, texts
from mlcycle.sources.tables import read_table

#: White space that no word holds; the vocabulary's pieces never reach across it.
BLANKS = r"[\x20\x09-\x0D]+"
#: The words that every task holds take at most so many bytes together, counting 32 for each one's ids.
HELD_BYTES = 12_000_000


@lru_cache(maxsize=1)
def _tokenizer(file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(file)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=1)
def _pieces(file: str) -> pa.Array:
    """The vocabulary's pieces in the order of their ids."""
    found = _tokenizer(file)
    return pa.array([found.id_to_token(k) for k in range(found.get_vocab_size())], pa.string())


def _encode_words(file: str, words: list[str]) -> list[list[int]]:
    return [found.ids for found in _tokenizer(file).encode_batch_fast(words, add_special_tokens=False)]


def _word_table(rows: DataFrame, file: str) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
    """Encode the most frequent words that fit into ``HELD_BYTES``: their places, their numbers of ids, and all ids.

    Counts form levels a quarter of a doubling wide, taken whole from the top,
    so only the levels' sizes and the words taken reach the driver."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "word"):
            ids = pa.array(_encode_words(file, batch.column("word").to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), ids], names=["word", "ids"])

    words = (rows.select(F.explode(F.split("text", BLANKS)).alias("word")).where("word != ''")
             .groupBy("word").agg(F.count("*").alias("n")))
    counts = stored(words.where("n > 1"), "word-counts").withColumn("level", F.floor(F.log2("n") * 4))
    sizes = counts.groupBy("level").agg(F.sum(F.octet_length("word") + 32).alias("bytes")).collect()
    taken, lowest = 0, None
    for level, size in sorted(sizes, reverse=True):
        taken += size
        if taken > HELD_BYTES:
            break
        lowest = level
    held = counts.where(F.col("level") >= lowest if lowest is not None else F.lit(False)).select("word").mapInArrow(
        encoded, "word string, ids array<int>").toArrow()
    ids = pa.chunked_array(held["ids"].chunks, pa.list_(pa.int32()))
    return ({word.encode(): k for k, word in enumerate(held["word"].to_pylist())},
            pc.list_value_length(ids).to_numpy().astype(np.int64), pc.list_flatten(ids).to_numpy())


def _joined_pieces(ids: pa.Array, file: str) -> pa.Array:
    """The text of each list of ids: every id meets its piece, and one space joins the pieces.

    The id-to-piece table has one row for each entry of the vocabulary, so
    every task holds it and joins whole batches of ids at once."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, _pieces(file).take(ids.flatten())), " ")


def _encode_texts(file: str, table, with_text: bool):
    """Put every word's ids at its place.  Words that are not in the table are encoded once for some megabytes of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, held_sizes, held_ids = table.value
        for batch in portions(batches, "text", 1 << 22):
            texts_words = [text.split() for text in texts(batch, "text")]
            words = [word for own in texts_words for word in own]
            at = np.fromiter((places.get(word, -1) for word in words), np.int64, len(words))
            missing = np.flatnonzero(at < 0)
            others = {word: len(places) + k for k, word in enumerate(dict.fromkeys(words[k] for k in missing))}
            at[missing] = [others[words[k]] for k in missing]
            found = _encode_words(file, [word.decode() for word in others])
            sizes = np.append(held_sizes, np.array([len(ids) for ids in found], np.int64))
            ids = np.append(held_ids, np.fromiter((k for own in found for k in own), np.int32))
            starts = np.cumsum(sizes) - sizes
            ends = np.append(0, np.cumsum(sizes[at]))
            line = ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
            cuts = ends[np.append(0, np.cumsum([len(own) for own in texts_words], dtype=np.int64))]
            found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(line, pa.int32()))
            text = [_joined_pieces(found, file)] if with_text else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, *text], names=["doc_id", "ids", "decoded"][:2 + len(text)])
    return run


def encode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
           with_text: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the text's token ids in a vocabulary whose pieces end at white space.

    Texts are split at white space, and their distinct words are counted over
    the whole corpus.  The most frequent ones, a bounded part, are encoded once
    into a table that all tasks hold; a task encodes the rare others it meets,
    each once for some megabytes of text.  No text is moved.  ``with_text`` adds
    ``decoded``, the text that ``decode`` gives for the ids.

    One row comes back for each row given, repeated ids or none included.  Null,
    empty and blank texts have no ids.  Special tokens written out in a text
    are encoded as such.  The file must be readable on every executor.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_word_table(rows, tokenizer_file))
    return rows.mapInArrow(_encode_texts(tokenizer_file, table, with_text),
                           "doc_id long, ids array<int>" + (", decoded string" if with_text else ""))


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of an array of token ids; a null array gives an empty text."""
    @F.arrow_udf("string")
    def joined(found: pa.Array) -> pa.Array:
        return _joined_pieces(found, tokenizer_file)
    return joined(ids)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode(read_table(spark, base_dir, "documents"), file, with_text=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
