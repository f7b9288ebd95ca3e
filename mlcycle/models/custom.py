"""Scoring with a user's own saved Python model, in Arrow batches.

A user model is any object with ``predict(pdf) -> Series``.  It is loaded
once on the driver and shipped to the executors with the task, where
``mapInPandas`` feeds it one Arrow batch at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.session import run_dir, ship_package
from mlcycle.sources.catalog import publish_named_table


class JsonThresholdModel:
    """A packaged rule model: the threshold lives in a JSON file; predicts 1
    when ``score >= threshold`` (a missing score gives 0)."""

    def __init__(self, threshold: float = 0.7, input_col: str = "score"):
        self.threshold = float(threshold)
        self.input_col = input_col

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder in any store that Spark can open."""
        spark.createDataFrame([(self.threshold, self.input_col)], "threshold double, input_col string").coalesce(1).write.json(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "JsonThresholdModel":
        return cls(*spark.read.schema("threshold double, input_col string").json(folder).first())

    def predict(self, pdf: pd.DataFrame) -> pd.Series:
        return (pdf[self.input_col] >= self.threshold).astype("int32")


def score_with_python_model(df: DataFrame, model, keep: list[str], output_col: str = "prediction",
                            output_type: str = "int") -> DataFrame:
    """One prediction per row from ``model.predict`` over Arrow batches."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keep]
                       + [f"`{output_col}` {output_type}"])

    def run(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            out[output_col] = model.predict(pdf).to_numpy()
            yield out

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def register_packages(spark: SparkSession, models: dict[str, object], registry: str) -> None:
    """Save each model to a folder of its own and publish the named table
    ``registry`` of model names and folders.  A model has ``save(spark, folder)``."""
    places = []
    for name, model in models.items():
        places.append((name, run_dir(spark, "python-model")))
        model.save(spark, places[-1][1])
    publish_named_table(spark.createDataFrame(places, "model_name string, folder string"), registry)


def load_packages(spark: SparkSession, registry: str, model_class: type) -> dict[str, object]:
    """All registered models by name, read with the class's ``load(spark, folder)``."""
    return {name: model_class.load(spark, folder) for name, folder in spark.table(registry).collect()}


REPLAY_COUNTS = ("n_rows", "n_flagged", "n_changed", "n_fixed", "n_broken")


def replay_decisions(log: DataFrame, models: dict[str, object], served: str = "prediction", label: str = "label") -> DataFrame:
    """What each model would have decided on logged requests, against what was served.

    One row per model: ``n_rows``, ``n_flagged`` (it predicts 1), ``n_changed`` (0 or 1
    was served and it predicts the other), and of these ``n_fixed`` and ``n_broken``,
    where the label agrees with the model or with what was served.  Every task reads its
    rows once for all models and returns only counts.  An empty log gives counts of 0.
    """
    def count(batches):
        totals = {name: [0] * len(REPLAY_COUNTS) for name in models}
        for pdf in batches:
            was, truth = pdf[served].to_numpy(float), pdf[label].to_numpy(float)
            for name, model in models.items():
                now = model.predict(pdf).to_numpy(float)
                changed = ((was == 0) | (was == 1)) & (was != now)
                found = (len(pdf), (now == 1).sum(), changed.sum(), (changed & (truth == now)).sum(), (changed & (truth == was)).sum())
                totals[name] = [a + int(b) for a, b in zip(totals[name], found)]
        yield pd.DataFrame([(name, *counts) for name, counts in totals.items()], columns=["model_name", *REPLAY_COUNTS])

    ship_package(log.sparkSession)
    names = log.sparkSession.createDataFrame([(name,) for name in models], "model_name string")
    counts = log.mapInPandas(count, "model_name string, " + ", ".join(f"{c} long" for c in REPLAY_COUNTS))
    return (names.join(counts, "model_name", "left").groupBy("model_name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REPLAY_COUNTS]))
