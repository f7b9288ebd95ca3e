"""Word-table encoding, source comparison and hard negatives against plain versions.

All texts and vectors are made up for these tests."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from mlcycle.llm import hard_negatives, source_divergence, word_table_bpe

SCHEMA = "doc_id long, text string, lang string, source string, key string, ids int, word string, n long, term string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(90)] + ["It's", "we'll", "42nd", "ét́e"]
    found = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(400)]
    blanks = " \t\n\x0b\x0c\r\x1c\x85  　﻿"
    return found + [None, "", " \n\t ", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "\x00 nul \x00", "今天天气很好 我们",
                    "x" * 5000, "word " * 3000, " ́combining", "ΣΑΣ İstanbul ǅ", *[f"a{b}b {b}'s" for b in blanks],
                    "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(None if k == 5 else k, t, [None, "xx", "yy", ""][k % 4], [None, "a", "b", "é", ""][k % 5], "k", 1, "w", 2, "t")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("held", [12_000_000, 900, 0])
def test_words_encode_and_decode_like_whole_texts(docs, texts, vocabulary, held, monkeypatch):
    """Whether tasks hold all words, some of them or none."""
    from tokenizers import Tokenizer
    monkeypatch.setattr(word_table_bpe, "HELD_BYTES", held)
    whole = Tokenizer.from_file(vocabulary)
    found = word_table_bpe.encode(docs, vocabulary, with_text=True).withColumn(
        "back", word_table_bpe.decode(F.col("ids"), vocabulary)).collect()
    assert all(r.decoded == r.back for r in found)
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    want = [(None if k == 5 else k, ids, whole.decode(ids, skip_special_tokens=False)) for k, ids in enumerate(want)]
    assert sorted(map(repr, want + want[:1])) == sorted(repr((r.doc_id, list(r.ids), r.back)) for r in found)


def test_sources_differ_as_a_statement_says(docs, texts, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 100)  # several tables a language
    documents = docs.select("text", "lang", "source").toArrow()
    want = duckdb.connect().execute(source_divergence.DOCUMENT_SOURCES_SQL).fetchall()
    found = source_divergence.audit(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert {r.part for r in found} == {"pair", "term"} and documents.num_rows


def test_chance_hits_among_prefixes_change_nothing(docs, monkeypatch):
    want = sorted(map(tuple, source_divergence.audit(docs).collect()))
    monkeypatch.setattr(source_divergence, "MAP_BITS", 64)
    monkeypatch.setattr(source_divergence, "GATHERED", 50)
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == want


def plain_negatives(rows, anchors):
    """Every anchor compared with all rows; ``rows``: id to (label, whole-number vector)."""
    def score(a, b):
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = []
    for a in anchors:
        ranked = sorted((r for r in rows if r != a), key=lambda r: (-score(a, r), r))
        for p in [r for r in ranked if rows[r][0] == rows[a][0]][:5]:
            inside = [r for r in ranked if rows[r][0] != rows[a][0] and 30 * score(a, p) <= 100 * score(a, r) <= 90 * score(a, p)]
            out += [(a, p, k + 1, r, score(a, p), score(a, r)) for k, r in enumerate(inside[:10])]
    return sorted(out)


@pytest.mark.parametrize("shard", [65_536, 60])
def test_negatives_are_those_of_a_full_comparison(spark, shard, monkeypatch):
    import math
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7 if shard < 100 else 4_096)
    draw = random.Random(8)
    rows = [(k, k % 4, [round(draw.gauss(0, 0.2) + (k % 3 == i) * 0.5, 2) for i in range(6)]) for k in range(300)]
    rows += [(300 + k, (k + 1) % 4, rows[k][2]) for k in range(40)]  # equal vectors, so equal scores
    rows += [(400, 1, [0.0] * 6), (410, 9, [1.0] * 6)]
    odd = [(500, None, [0.1] * 6), (510, 1, None), (520, 1, [0.1, None] * 3), (530, 1, [float("nan")] * 6),
           (540, 1, [float("inf")] * 6), (550, 1, [0.1]), (None, 1, [0.1] * 6), rows[0], rows[10]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, score int, shard string")
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    whole = {r[0]: (r[1], [math.floor(256 * x) for x in r[2]]) for r in rows}
    assert sorted(map(tuple, found)) == plain_negatives(whole, [r for r in whole if r % 10 == 0])


def test_reading_stops_before_the_lists_end():
    """One strong dimension decides, so few rows are read."""
    import numpy as np
    vectors = np.stack([np.arange(10_000), np.zeros(10_000, int)], 1)
    lists = hard_negatives.SortedLists(np.arange(10_000), np.zeros(10_000, int), vectors)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read.append(len(at))
            return np.asarray(self)[at]
    lists.vectors = lists.vectors.view(Watched)
    (rows, scores), = lists.best(np.array([2, 0]), np.ones(10_000, bool), [(0, 100_000)], 10)
    assert rows.tolist() == list(range(9_999, 9_989, -1)) and scores[0] == 19_998 and sum(read) < 100


def test_empty_tables(spark, vocabulary):
    empty = spark.createDataFrame([], SCHEMA)
    assert word_table_bpe.encode(empty, vocabulary).count() == 0
    assert source_divergence.audit(empty).count() == 0
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_negatives(none, F.lit(True)).count() == 0
