"""Audit replicas of web archives with hash trees over their records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlcycle.llm.shared import stored

#: The smallest range of offsets with a node of its own spans 2^16 bytes; each larger one joins 2^4 of these.
LEAF_BITS, FAN_BITS = 16, 4


def warc_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Lay out pages as WARC resource records, one archive for each input partition.

    Returns ``archive``, ``offset`` (of the record's first byte in its archive)
    and ``record`` (bytes).  Null fields are written as empty."""
    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, end = TaskContext.get().partitionId(), 0
        for batch in batches:
            offsets, records = [], []
            for row in batch.to_pylist():
                body = (row["html"] or "").encode()
                head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{row['page_id']}>\r\n"
                        f"WARC-Target-URI: {row['url'] or ''}\r\nContent-Type: text/html\r\n"
                        f"Content-Length: {len(body)}\r\n\r\n")
                records.append(head.encode() + body + b"\r\n\r\n")
                offsets.append(end)
                end += len(records[-1])
            yield pa.RecordBatch.from_arrays([pa.array([archive] * len(records), pa.int64()), pa.array(offsets, pa.int64()),
                                              pa.array(records, pa.binary())], names=["archive", "offset", "record"])

    return pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).mapInArrow(
        lay_out, "archive long, offset long, record binary")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of a replica's trees: ``archive``, ``at`` (the offset) and the hash of the record there."""
    one = F.coalesce(F.sha2("record", 256), F.lit("none"))
    return stored(records.where("archive is not null and offset is not null")
                  .groupBy("archive", F.col("offset").cast("long").alias("at"))
                  .agg(F.array_join(F.array_sort(F.collect_list(one)), " ").alias("hash")), "record-hashes")


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """All levels of a replica's trees, leaves first, as rows (archive, at, hash).

    A node above the leaves stands for a range of offsets and hashes the
    positions and hashes of its parts in order: the records that start in its
    64 KiB, or 16 smaller ranges.  The last level has one root per archive.
    """
    tree = [leaves]
    for level in range(levels):
        parts = F.array_sort(F.collect_list(F.struct("at", "hash")))
        tree.append(tree[-1].groupBy("archive", F.shiftright("at", FAN_BITS if level else LEAF_BITS).alias("range"))
                    .agg(F.sha2(F.to_json(parts), 256).alias("hash")).withColumnRenamed("range", "at"))
    return tree


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """Find the records in which two replicas of the same archives differ.

    Both have ``archive``, ``offset`` and ``record``.  The roots are compared
    first, then only the parts of ranges that differ, down to single records,
    so equal archives cost one comparison each.

    Returns ``archive``, ``offset`` and ``finding``: ``changed``, ``missing``
    (only in ``replica``) or ``extra`` (only in ``other``).  A null record
    equals only another null one; records repeated at one offset are compared
    together; rows without archive or offset are left out.
    """
    leaves = [record_hashes(replica), record_hashes(other)]
    last = max(side.agg(F.coalesce(F.max("at"), F.lit(0))).first()[0] for side in leaves)
    levels = 1 + max(0, -(-(last.bit_length() - LEAF_BITS) // FAN_BITS))
    trees = [hash_tree(side, levels) for side in leaves]
    found = None
    for level in range(levels, -1, -1):
        ours, theirs = (tree[level] for tree in trees)
        if found is not None:
            suspect = found.select("archive", F.col("at").alias("range"))
            ours, theirs = (side.withColumn("range", F.shiftright("at", FAN_BITS if level else LEAF_BITS))
                            .join(suspect, ["archive", "range"], "left_semi") for side in (ours, theirs))
        found = stored(
            ours.select("archive", "at", F.col("hash").alias("ours"))
            .join(theirs.select("archive", "at", F.col("hash").alias("theirs")), ["archive", "at"], "full")
            .where(~F.col("ours").eqNullSafe(F.col("theirs"))), "differing-ranges")
    return found.select("archive", F.col("at").alias("offset"), F.when(F.col("theirs").isNull(), "missing").when(
        F.col("ours").isNull(), "extra").otherwise("changed").alias("finding"))
