"""The real-time path: events are scored with their customer's features soon after they land."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mlcycle.models.gbt import positive_probability
from mlcycle.operators.asof import StoredHistory, asof_join
from mlcycle.sources.catalog import append_to_named_table
from mlcycle.streaming.jobs import DEFAULT_TRIGGER, checkpoint_of

LOG_COLUMNS = ["customer_id", "event_ts", "region", "country", "feature_ts", "event_count_30d", "avg_amount_30d",
               "probability_1", "prediction"]


def score_events(events: DataFrame, features: DataFrame | StoredHistory, profiles: DataFrame, model: Transformer) -> DataFrame:
    """Each event with its customer's country and newest features at or before it, and the model's score.

    Every event gives one row.  Without features its count and mean are 0, as
    is a mean that is missing or NaN; without a profile its country is NULL.
    """
    known = asof_join(events.select("customer_id", "event_ts", "region"), features, key="customer_id", left_ts="event_ts",
                      right_ts="feature_ts", values=["event_count_30d", "avg_amount_30d"], version_ts_as="feature_ts")
    filled = known.withColumns({"event_count_30d": F.coalesce("event_count_30d", F.lit(0)),
                                "avg_amount_30d": F.coalesce(F.nanvl("avg_amount_30d", F.lit(0.0)), F.lit(0.0))})
    rows = filled.join(profiles.select("customer_id", "country"), "customer_id", "left")
    return (positive_probability(model.transform(rows))
            .withColumn("prediction", F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0)).select(*LOG_COLUMNS))


def start_event_scoring(events: DataFrame, features: DataFrame | StoredHistory, profiles: DataFrame, model: Transformer,
                        target: str, *, trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Score a stream of events into the named log table ``target``.

    The as-of join needs a whole micro-batch, so each is scored as a table and
    written to a partition of its own (``load_no``).  A micro-batch that is
    repeated after a failure replaces its partition, so no event is logged twice.
    """
    def log_scores(batch: DataFrame, number: int) -> None:
        scored = score_events(batch, features, profiles, model)
        if not batch.sparkSession.catalog.tableExists(target):  # empty first: a failed write leaves no half table
            append_to_named_table(scored.limit(0), target, number)
        append_to_named_table(scored, target, number)

    writer = events.writeStream.option("checkpointLocation", checkpoint_of(events.sparkSession, target)).foreachBatch(log_scores)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()
