"""Exports: headed CSV that reads back to the same rows, and JSON request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ISO-8601 in UTC with six fraction digits, so no microsecond is lost.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": CSV_TIME_FORMAT,
    "timeZone": "UTC",
    # Keep spaces as written; NULL is an empty cell, an empty string a quoted one.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
}


def export_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write headed UTF-8 CSV files with ISO microsecond times.

    Cells may hold line breaks, so a reader takes each file whole; files of at
    most ``rows_per_file`` rows keep its tasks small."""
    df.write.options(**CSV_EXPORT_OPTIONS).option("maxRecordsPerFile", rows_per_file).mode("error").csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``export_csv`` back with the declared schema."""
    opts = dict(CSV_EXPORT_OPTIONS)
    # An unquoted empty cell becomes this marker and then NULL; a quoted empty
    # cell stays the empty string.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("multiLine", "true").csv(path)


def request_bodies(records: DataFrame, batch_size: int) -> DataFrame:
    """Pack rows into JSON bodies ``{"dataframe_records": [...]}`` of at most
    ``batch_size`` records, every row in exactly one body.

    Rows are batched inside their input partition: a row's position in its
    partition comes from ``monotonically_increasing_id``, so no sort or
    global numbering is needed and the groups are bounded by ``batch_size``.
    NULL fields are written as ``null``.
    """
    mid = F.monotonically_increasing_id()
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    rows = records.select(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("_rec"),
                          mid.alias("_mid"))
    rows = rows.select("_rec", (F.shiftright("_mid", 33) * F.lit(1 << 30)
                                + F.floor(pos / F.lit(batch_size))).alias("batch_id"))
    grouped = rows.groupBy("batch_id").agg(F.collect_list("_rec").alias("_recs"))
    return grouped.select(
        "batch_id", F.size("_recs").cast("int").alias("n_records"),
        F.concat(F.lit('{"dataframe_records": ['), F.array_join("_recs", ", "), F.lit("]}")).alias("body"))
