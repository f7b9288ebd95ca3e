"""Path-based Parquet tables: append with added columns, create-or-refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``append_to_table``; files written before a column
    was added read NULL there."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_to_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if absent.

    A batch may carry columns the table lacks: they are added, and earlier
    rows read NULL there.  Columns the batch lacks are written as NULL.  A
    column whose type would change is rejected.  Nothing is de-duplicated.
    """
    if path_exists(spark, path):
        existing = read_appended(spark, path).schema
        have = {f.name: f.dataType for f in existing.fields}
        for f in df.schema.fields:
            if f.name in have and have[f.name] != f.dataType:
                raise TypeError(f"column {f.name} is {have[f.name].simpleString()} in the table, "
                                f"{f.dataType.simpleString()} in the batch")
        cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in existing.fields]
        cols += [F.col(c) for c in df.columns if c not in have]
        df = df.select(*cols)
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table.  ``create`` writes only if nothing is there yet;
    ``overwrite``/``refresh`` replace the content."""
    spark_mode = {"create": "ignore", "refresh": "overwrite"}.get(mode, mode)
    df.write.mode(spark_mode).parquet(path)
