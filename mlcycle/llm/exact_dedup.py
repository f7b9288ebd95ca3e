"""Exact duplicate documents by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.llm.shared import stored
from mlcycle.sources.tables import read_table

#: The characters that do not count when texts are compared.
BLANKS = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """Find documents whose texts are equal once white space is removed.

    Each input partition turns its texts into a run of digests.  The runs are
    merged ``fan_in`` at a time, round after round, until one is left.  Every
    merge keeps, per digest, the number of rows and the best row so far: the
    longest original text in code points, then the smallest id.  Groups
    shrink at every level, so a text repeated in a third of all rows costs its
    last merge no more than ``fan_in`` rows.  Rows merge only if the SHA-256,
    a second, independent hash and the length of their texts all agree.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  A null text counts as empty, so empty,
    blank and null texts form one group.  Rows that repeat an id with an equal
    text share its verdict; a null id stays only where its group has no other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    runs = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.length(body).cast("long").alias("chars"),
                    F.translate(body, BLANKS, "").alias("plain"))
        .select("doc_id", "chars", F.unhex(F.sha2("plain", 256)).alias("digest"), F.xxhash64("plain").alias("check"),
                F.length("plain").alias("length"), F.spark_partition_id().alias("run")), "digest-runs")
    key = ["digest", "check", "length"]
    tree = runs.select(*key, "run", F.lit(1).cast("long").alias("size"),
                       F.struct(F.col("doc_id").isNotNull().alias("named"), "chars", (-F.col("doc_id")).alias("order")).alias("best"))
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        tree = (tree.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy(*key, "run").agg(F.sum("size").alias("size"), F.max("best").alias("best")))
        left = -(-left // fan_in)
        if left == 1:
            break
    groups = tree.where("size > 1").select(*key, "size", (-F.col("best.order")).alias("keep"))
    return (runs.join(groups, key, "left")
            .select("doc_id", F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stands for its group of equal texts."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY plain ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY plain ORDER BY chars DESC, doc_id) AS kept,
       sha256(plain) AS text_sha256
FROM d
"""
