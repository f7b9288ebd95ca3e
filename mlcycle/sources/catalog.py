"""Tables by name in the session's catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.session import dataset_dir, run_dir


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a database, in a new folder below the work folder, unless it exists."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{run_dir(spark, database)}'")


def append_to_named_table(df: DataFrame, table: str, load_no: int | None = None) -> None:
    """Append rows to a named Parquet table, creating it if absent.

    Columns match by name.  Those the table lacks are added, and earlier rows read
    NULL there; those the batch lacks are written as NULL.  With ``load_no`` the
    table is partitioned by a column of that name, and the rows replace what an
    earlier try of this load left there.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        if load_no is None:
            df.write.format("parquet").saveAsTable(table)
        else:
            df.withColumn("load_no", F.lit(load_no)).write.format("parquet").partitionBy("load_no").saveAsTable(table)
        return
    have = {f.name: f.dataType for f in spark.table(table).schema}
    for field in df.schema:
        if have.get(field.name, field.dataType) != field.dataType:
            raise TypeError(f"column {field.name} is {have[field.name].simpleString()} in {table}, "
                            f"{field.dataType.simpleString()} in the batch")
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in have]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    fields = [f for f in spark.table(table).schema if load_no is None or f.name != "load_no"]
    rows = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in fields])
    if load_no is None:
        rows.write.insertInto(table)
    else:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_no = {int(load_no)}) SELECT * FROM {{rows}}", rows=rows)


def publish_named_table(df: DataFrame, table: str) -> None:
    """Replace a named table's content in one step, creating the table if absent.

    The rows are written to a new folder first, and the table is pointed there
    once they are complete.  A run that fails on the way leaves the earlier
    content in place, and who reads that already can finish."""
    spark = df.sparkSession
    folder = run_dir(spark, "published")
    df.write.parquet(folder)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def create_partitioned_table(df: DataFrame, table: str, column: str) -> None:
    """Write a named table partitioned by one column, in a new folder, unless it exists."""
    if not df.sparkSession.catalog.tableExists(table):
        (df.hint("rebalance", column).write.format("parquet").partitionBy(column)
         .option("path", run_dir(df.sparkSession, "partitioned")).saveAsTable(table))


def move_partition(spark: SparkSession, source: str, target: str, column: str, value: str) -> None:
    """Move one partition between two named tables of the same columns.

    The target is pointed at the partition's folder and the source forgets it, so
    no row is copied.  A move that failed halfway can be repeated, and so can one that is done.
    """
    spec = f"PARTITION ({column} = '{value}')"

    def folder(table: str) -> str | None:
        if spark.sql(f"SHOW PARTITIONS {table} {spec}").isEmpty():
            return None
        return spark.sql(f"DESCRIBE EXTENDED {table} {spec}").filter("col_name = 'Location'").first()["data_type"]

    place, there = folder(source), folder(target)
    if place is None:
        return
    if there not in (None, place):
        raise ValueError(f"{target} already has other rows with {column} {value}")
    spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS {spec} LOCATION '{place}'")
    spark.sql(f"ALTER TABLE {source} DROP IF EXISTS {spec}")


def catalog_database(spark: SparkSession, base_dir: str) -> str:
    """The name of the database that holds what is derived from one source folder."""
    return f"mlcycle_{os.path.basename(dataset_dir(spark, base_dir))}"
