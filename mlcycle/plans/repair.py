"""Taking back faulty loads, with everything that was derived from them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.functions.columns import utc_day
from mlcycle.operators.features import feature_history_daily, history_after_withdrawal
from mlcycle.plans.events import training_rows
from mlcycle.plans.features import LOOKBACK, merge_versions
from mlcycle.session import dataset_dir, saved
from mlcycle.sources.bronze import path_exists
from mlcycle.sources.catalog import (
    catalog_database, create_partitioned_table, ensure_database, move_partition, publish_named_table,
)
from mlcycle.sources.tables import read_table

FAULTY_DAY = "2025-03-05"  # UTC date of the loads taken back
LOOKBACK_DAYS = int(LOOKBACK.split()[0])


@dataclass(frozen=True)
class LoadTables:
    """Events by the day they were loaded, those taken back, and what is derived from the events."""

    loads: str
    withdrawn: str
    training: str
    features: str

    def create(self, events: DataFrame) -> None:
        """Write the tables that do not exist yet from ``events`` with their ``ingest_ts``."""
        spark, rows = events.sparkSession, events.withColumn("load_day", utc_day("ingest_ts"))
        create_partitioned_table(rows, self.loads, "load_day")
        create_partitioned_table(rows.limit(0), self.withdrawn, "load_day")
        if not path_exists(spark, self.features):
            merge_versions(spark, feature_history_daily(spark.table(self.loads), lookback=LOOKBACK), self.features)

    def _near(self, spark: SparkSession, day: str) -> DataFrame:
        """All events that share a feature version with an event loaded on ``day``, marked ``of_day``."""
        both = [spark.table(self.loads).withColumn("of_day", F.col("load_day") == F.lit(day).cast("date")),
                spark.table(self.withdrawn).filter(F.col("load_day") == F.lit(day).cast("date")).withColumn("of_day", F.lit(True))]
        events = both[0].unionByName(both[1])
        first, last = events.filter("of_day").agg(F.min("event_ts"), F.max("event_ts")).select(
            *[F.unix_micros(c) for c in ("min(event_ts)", "max(event_ts)")]).first()
        if first is None:
            return events.limit(0)
        reach = (LOOKBACK_DAYS + 1) * 86_400_000_000
        return events.filter(F.col("event_ts").between(F.timestamp_micros(F.lit(first - reach)),
                                                       F.timestamp_micros(F.lit(last + reach))))

    def withdraw(self, spark: SparkSession, day: str) -> DataFrame:
        """Take back all events loaded on a UTC day and return the feature versions that covered them.

        Their partition moves to the withdrawn events, the versions are replaced or
        deleted, and the training table is published anew.  A second run finds
        the partition moved and ends with the same tables and result.
        """
        move_partition(spark, self.loads, self.withdrawn, "load_day", day)
        versions = saved(history_after_withdrawal(self._near(spark, day), F.col("of_day"), lookback=LOOKBACK), "repaired-versions")
        self._refresh(spark, versions)
        return versions

    def restore(self, spark: SparkSession, day: str) -> DataFrame:
        """Bring back the events of a withdrawn day and return the feature versions that cover them."""
        move_partition(spark, self.withdrawn, self.loads, "load_day", day)
        versions = saved(feature_history_daily(self._near(spark, day), lookback=LOOKBACK, is_new=F.col("of_day")),
                         "restored-versions")
        self._refresh(spark, versions)
        return versions

    def _refresh(self, spark: SparkSession, versions: DataFrame) -> None:
        merge_versions(spark, versions, self.features)
        publish_named_table(training_rows(spark.table(self.loads)), self.training)


def load_tables(spark: SparkSession, base_dir: str) -> LoadTables:
    """The tables by load day that belong to one source folder."""
    database = catalog_database(spark, base_dir)
    ensure_database(spark, database)
    return LoadTables(*[f"{database}.{name}" for name in ("events_by_load", "withdrawn_events", "training_by_load")],
                      os.path.join(dataset_dir(spark, base_dir), "features_by_load"))


def bad_load_rollback(spark: SparkSession, base_dir: str, day: str = FAULTY_DAY) -> DataFrame:
    """Undo one day's loads: the feature versions that they touched, as they are without them."""
    tables = load_tables(spark, base_dir)
    tables.create(read_table(spark, base_dir, "bronze_events"))
    return tables.withdraw(spark, day).select("customer_id", "feature_ts", "n_withdrawn", "is_deleted",
                                              "event_count_30d", "avg_amount_30d")
