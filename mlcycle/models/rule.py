"""A rule model: predict 1 when a score reaches a threshold.

It is an MLlib ``Transformer`` with one ``Param``, saved and loaded with
MLlib's own persistence, so a reloaded model applies the same threshold and
can sit in a ``Pipeline`` or score a stream.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from mlcycle.functions.columns import rule_prediction

DEFAULT_THRESHOLD = 0.7  # score at or above which the rule predicts the positive class


class ThresholdModel(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """``outputCol = 1`` when ``inputCol >= threshold`` (inclusive), else 0; a
    NULL or NaN score gives 0."""

    threshold = Param(Params._dummy(), "threshold", "score at or above which the prediction is 1",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str = "score", outputCol: str = "rule_prediction",
                 threshold: float = DEFAULT_THRESHOLD):
        super().__init__()
        self._setDefault(threshold=DEFAULT_THRESHOLD, inputCol="score", outputCol="rule_prediction")
        self._set(**self._input_kwargs)

    def getThreshold(self) -> float:
        return self.getOrDefault(self.threshold)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(),
                                  rule_prediction(self.getInputCol(), self.getThreshold()))
