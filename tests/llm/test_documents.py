"""Text operators against brute-force versions on small rows.  All texts are made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from mlcycle.llm import (exact_dedup, language_id, mixing, packing, shingle_join, substring_dedup,
                         )

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, node string, size int"


@pytest.fixture(scope="module")
def texts():
    """Random prose with near and exact copies, shared passages, and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    found = [" ".join(draw.choices(words, k=draw.randint(1, 160))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=30))
    for k in range(12):
        near = found[k].split()
        near[len(near) // 2] = "changed"
        found += [" ".join(near), found[k].replace(" ", "\n\t", 3), found[k].upper()]
        found[k + 20] += " " + passage
    return found + [None, "", " \n ", "one", "one", "two words", "!!! ...", "\x00 nul", "x " * 3000, " " * 3000 + "y", "end<|endoftext|> of text"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(k, t, None if k % 7 == 0 else "xx", [None, "a", "b", "é"][k % 4], 1, "k", "n", 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    return spark.createDataFrame([(1, "a b c", "xx", "s"), (1, "a b c", "xx", "s"), (None, "a b c", None, None)],
                                 "doc_id long, text string, lang string, source string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups = defaultdict(list)
    for k, p in enumerate(plain):
        groups[p].append(k)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()}
    assert len(found) == len(texts)
    for k, p in enumerate(plain):
        keep = min(groups[p], key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(found[k]) == (k, keep, len(groups[p]), k == keep, hashlib.sha256(p.encode()).hexdigest())


def test_near_copies(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_a_large_family_is_searched_in_blocks(docs, monkeypatch):
    want = sorted(map(tuple, shingle_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(shingle_join, "BLOCK", 150)
    assert sorted(map(tuple, shingle_join.near_duplicates(docs).collect())) == want


def test_a_common_phrase_does_not_join_families(spark, monkeypatch):
    """Pairs share a passage, and all texts a phrase: only the pairs are searched for similar sets."""
    def words(name, n):
        return [f"{name}{k}" for k in range(n)]

    rows = [(k, " ".join(words("phrase", 16) + words(f"pair{k // 2}_", 60) + words(f"own{k}_", 40))) for k in range(24)]
    graphs, components = [], shingle_join.connected_components
    monkeypatch.setattr(shingle_join, "connected_components", lambda edges: graphs.append(components(edges)) or graphs[-1])
    monkeypatch.setattr(shingle_join, "MOST_REPEATED", 0)  # as in a corpus with far more repeated shingles than tasks can hold
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.doc_id == r.component_id for r in found)
    assert sorted(r["count"] for r in graphs[0].groupBy("component").count().collect()) == [2] * 12


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for k, t in enumerate(texts):
        w = WORD.findall(t or "")
        own = [tuple(w[i:i + 13]) for i in range(len(w) - 12)]
        covered = {j for i, x in enumerate(own) if x in seen for j in range(i, i + 13)}
        seen.update(own)
        left = " ".join(x for j, x in enumerate(w) if j not in covered)
        want[k] = (len(w), len(covered), hashlib.sha256(left.encode()).hexdigest(), left)
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs, keep_text=True).collect()}
    assert found == want
    assert any(w[1] for w in want.values())


def test_pieces_rebuild_every_text(docs, texts):
    import os
    from tokenizers import Tokenizer
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, places, total = defaultdict(list), defaultdict(list), 0
    for r in packing.pack(docs, capacity=64, keep_ids=True).collect():
        found[r.doc_id].append((r.piece, r.start, list(r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) and r.length == len(r.ids)
        total += r.length
    for k, t in enumerate(texts):
        ids = full.encode(t or "", add_special_tokens=False).ids + [2]
        pieces = sorted(found[k])
        assert sum((p[2] for p in pieces), []) == ids
        assert len(pieces) == -(-len(ids) // 64) and all(len(p[2]) == 64 for p in pieces[1:])
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.05 * total / 64 + 2


def test_mix_comes_near_its_targets(docs, texts):
    mixed, schedule = mixing.mix_sources(docs, block_words=4)
    rows = mixed.collect()
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, rows))
    sizes = {k: len(WORD.findall(t or "")) for k, t in enumerate(texts)}
    by_source = defaultdict(list)
    for r in rows:
        assert r["size"] == sizes[r.doc_id] and 0 <= r.taken <= 2 * r["size"]
        by_source[r.source].append(r)
    targets = {s: own[0].target for s, own in by_source.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s, own in by_source.items():
        size = sum(r["size"] for r in own)
        assert own[0].source_size == size and targets[s] <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in own) - targets[s]) <= 12
    assert schedule.select("slot").distinct().count() == schedule.count()


def test_small_sources_meet_their_targets(spark):
    """With default blocks every source, down to one of a single word, gives its target to the nearest block."""
    words = {"a": [20], "b": [65], "c": [1], "d": [3000, 1, 0], "e": [7] * 40, None: [900]}
    rows = [(k, "w " * n, source) for k, (source, n) in enumerate((s, n) for s, sizes in words.items() for n in sizes)]
    mixed, schedule = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for source, sizes in words.items():
        found = [r for r in mixed.collect() if r.source == source]
        assert [r.size for r in sorted(found, key=lambda r: r.doc_id)] == sizes
        assert all(r.taken <= 2 * r.size for r in found)
        assert abs(sum(r.taken for r in found) - found[0].target) <= 1 + max(1, sum(sizes) / 64) / 2, source
    slots = [r.slot for r in schedule.collect()]
    assert len(slots) == len(set(slots))


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ein", "ö"], "cc": ["про", "ст", "ий", "не"]}
    rows = [(k, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(12)), lang)
            for k in range(240) for lang in [["aa", "bb", "cc"][k % 3]]]
    rows += [(900, None, "aa"), (901, "12 34 !!", "bb"), (902, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.fit(table.where("doc_id % 4 != 1"))
    found = language_id.predict(table, trees).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.lang_pred == ("und" if r.doc_id >= 900 else r.lang) and 0 <= r.score <= 1


def test_code_lengths_are_those_of_a_real_code(spark):
    """In every state the probabilities of all bytes sum to one."""
    import numpy as np
    table = spark.createDataFrame([(k, "abc abd abe " * 9, "aa") for k in range(9)], "doc_id long, text string, lang string")
    for bits in language_id.fit(table).bits:
        assert np.allclose(np.exp2(-bits.reshape(-1, 256).astype(float)).sum(1), 1, atol=1e-4)


def run_all(docs):
    from pyspark.sql import functions as F
    yield exact_dedup.exact_duplicates(docs)
    yield shingle_join.near_duplicates(docs)
    yield substring_dedup.remove_repeats(docs)
    yield packing.pack(docs)
    yield mixing.mix_sources(docs)[0]
    yield language_id.predict(docs, language_id.fit(docs))


def test_repeated_and_missing_ids_keep_their_rows(repeated):
    for found in run_all(repeated):
        assert found.count() == 3


def test_language_states_take_two_bytes_each(spark):
    docs = spark.createDataFrame([(k, "en" if k % 2 else "de", "the quick fox" if k % 2 else "der flinke Fuchs")
                                  for k in range(100)], "doc_id long, lang string, text string")
    assert language_id.fit(docs).states.itemsize <= 2
