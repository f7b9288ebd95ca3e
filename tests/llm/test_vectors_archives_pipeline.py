"""Vector links, the archive audit and the pipeline.  All data, damage included, is made up for these tests."""

import numpy as np
import pytest

from mlcycle.llm import fixity, vector_links


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(300, 16))
    near = np.concatenate([base[:40] + 0.05 * draw.normal(size=(40, 16)), base[0] + 0.05 * draw.normal(size=(150, 16))])
    vectors = np.concatenate([base, near, base[:5], 3 * base[5:8]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    rows = [(k, v) for k, v in enumerate([*vectors.tolist(), *odd])]
    found = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), shard_rows=200, block_rows=100).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.where(links, label, len(label)).min(1)
    assert len(found) == len(rows)
    right = [found[k].n_links == links[k].sum() - 1 and found[k].component_id == label[k] for k in range(len(unit))]
    assert np.mean(right) >= 0.98
    for k in range(len(unit), len(rows)):
        assert tuple(found[k]) == (k, 0, k, True)


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.fixture(scope="module")
def records(spark):
    pages = spark.createDataFrame([(k, f"http://example.org/{k}", "<p>" + "é" * (k * 7 % 900)) for k in range(800)]
                                  + [(None, None, None)], "page_id long, url string, html string").repartition(2)
    return spark.createDataFrame(fixity.warc_records(pages).toPandas(), "archive long, offset long, record binary")


def test_records_follow_each_other(records):
    ends = {}
    for r in records.orderBy("archive", "offset").collect():
        assert r.offset == ends.get(r.archive, 0) and r.record.startswith(b"WARC/1.1\r\n")
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(body) - 4}".encode() in head
        ends[r.archive] = r.offset + len(r.record)


def test_audit_finds_exactly_the_damage(spark, records):
    rows = records.collect()
    other = [tuple(r) for r in rows]
    want = {(rows[9].archive, rows[9].offset): "changed", (rows[500].archive, rows[500].offset): "missing", (7, 5): "extra"}
    other[9] = (rows[9].archive, rows[9].offset, bytes(rows[9].record) + b"!")
    other[500] = (7, 5, b"new")
    found = fixity.audit(records, spark.createDataFrame(other, records.schema)).collect()
    assert {(r.archive, r.offset): r.finding for r in found} == want
    assert fixity.audit(records, records).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_every_stage_keeps_the_columns_and_takes_effect(spark):
    import corpus_pipeline
    prose = [" ".join(f"word{(k * 31 + j * j) % 97}x{k}" for j in range(80)) for k in range(12)]
    texts = prose + [prose[0], prose[1].replace("word", "word", 1) + " end", None, "12345", ""]
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, "")
        assert kept.schema.names == docs.schema.names
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[:3] == [14, 13, 12]
    assert docs.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.STAGES[4][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert all(r.ids and len(r.ids) == r.length for r in packed.collect())


def test_stages_keep_columns_of_any_name(spark):
    """Further columns may be named like those that the operators add."""
    import corpus_pipeline
    rows = [(k, " ".join(f"word{(k * 31 + j * j) % 97}x{k}" for j in range(80)), "en", "s", 0.25, k, "mine", None) for k in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, size long, "
                                       "lang_pred string, taken int")
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, "")
        assert kept.schema.names == docs.schema.names
        assert all((r.score, r.size, r.lang_pred, r.taken) == (0.25, r.doc_id, "mine", None) for r in kept.collect())
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").isEmpty()


def test_copies_keep_a_row_with_an_id(spark):
    from mlcycle.llm.exact_dedup import exact_duplicates
    docs = spark.createDataFrame([(None, "a  b"), (3, "a b"), (2, "ab"), (None, "c")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()} == {
        (None, 3, False), (3, 3, True), (2, 3, False), (None, None, True)}
