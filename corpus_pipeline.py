"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each gets what the one before kept.  All but
the last return the columns of ``documents``, whatever further columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.llm import exact_dedup, language_id, mixing, packing, shingle_join
from mlcycle.llm.shared import WORD, stored
from mlcycle.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids, one row each.  A row without an id goes:
    no later stage could refer to it."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts that are in no learned language: those without a letter and
    those that no language explains better than the others together."""
    guessed = language_id.predict(docs.select(F.struct("*").alias("doc"), "text"), language_id.fit(docs))
    return guessed.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return _only(docs, shingle_join.near_duplicates(docs).where("doc_id = component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their shares.

    A document that the mix takes twice appears twice.  The last document a
    source gives on a pass may be cut; its first words stay, joined by spaces."""
    taken = mixing.mix_sources(docs)[0].where("taken > 0").select("doc_id", "size", "taken")
    rows = (docs.select(F.struct("*").alias("doc"), "doc_id").join(taken, "doc_id")
            .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1))))
    words = F.least(F.col("size"), F.col("taken") - F.col("pass") * F.col("size"))
    cut, text, doc = words < F.col("size"), F.col("doc.text"), F.col("doc")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    rows = rows.withColumn("cut", cut).withColumn("doc", doc.withField("text", F.when(cut, start).otherwise(text)))
    if "n_chars" in docs.columns:
        length = F.when(F.col("cut"), F.length("doc.text").cast("long")).otherwise(F.col("doc.n_chars"))
        rows = rows.withColumn("doc", doc.withField("n_chars", length))
    return rows.select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it in sequences of 1024 tokens; each piece brings its token ids."""
    return packing.pack(docs, keep_ids=True)


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
