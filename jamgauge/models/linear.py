"""Linear models trained with MLlib and scored with column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, lit

from jamgauge.functions.numbers import clamp
from jamgauge.sources.table import Table

_RIDGE = 1e-3
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Weights keyed by feature column. A model fitted on empty data has no weights and scores 0."""

    weights: dict[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-clamp(self.score(), -30.0, 30.0)))

    def save(self, spark: SparkSession, path: str) -> None:
        coefficients = {_INTERCEPT: self.intercept, **self.weights}
        columns = [lit(value).alias(name) for name, value in coefficients.items()]
        Table(spark, path).replace(spark.range(1, numPartitions=1).select(*columns))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        coefficients = Table(spark, path).read().first().asDict()
        intercept = coefficients.pop(_INTERCEPT)
        return cls(coefficients, intercept)


def _fit_model(
    estimator, examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = assembler.transform(examples).select(
        "features", label.cast("double").alias("label")
    )
    model = estimator.fit(train_df)
    return LinearModel(
        dict(zip(features, map(float, model.coefficients))), float(model.intercept)
    )


def fit_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge regression using the normal equations, which need one pass over the data."""
    if examples.isEmpty():
        return LinearModel({})
    return _fit_model(
        GeneralizedLinearRegression(regParam=_RIDGE), examples, features, label
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression, falling back to smoothed log-odds if either class is missing."""
    n_positive, n_negative = examples.agg(count_if(label), count_if(~label)).first()
    if not n_positive or not n_negative:
        return LinearModel({}, math.log((n_positive + 1) / (n_negative + 1)))
    estimator = LogisticRegression(regParam=_RIDGE, maxIter=50, tol=1e-4)
    return _fit_model(estimator, examples, features, label)
