"""Next-hour forecasts of mean speed and jam onset for each location.

Both models combine recency-weighted features from the previous hour with the location's historical
profile for that time of week.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log, when

from jamgauge.functions.congestion import is_high
from jamgauge.functions.numbers import clamp, finite_or_null
from jamgauge.models import evaluation, features
from jamgauge.models.linear import LinearModel, fit_logistic, fit_regression
from jamgauge.operators.readings import (
    TIME_OF_WEEK,
    filter_known_level,
    hourly,
    filter_finite_speed,
)
from jamgauge.rules import MEDIUM, THRESHOLDS
from jamgauge.sources.scratch import materialize
from jamgauge.sources.table import Table


class NextHourModel(ABC):
    """Base class for models stored in a folder as `profiles`, `weights` and test `report` tables.

    Each hourly aggregate (cell) has a numeric `outcome`. An example is an aggregate shifted forward
    by one hour and labelled with that hour's outcome as `actual`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._weights_path = f"{folder}/weights"
        self.profiles = Table(spark, f"{folder}/profiles")
        self.report = Table(spark, f"{folder}/report")

    @abstractmethod
    def _cells(self, readings: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _featured(self, examples: DataFrame, train_label: Column) -> DataFrame: ...

    @abstractmethod
    def _fit(self, examples: DataFrame) -> LinearModel: ...

    @abstractmethod
    def _predicted(self, examples: DataFrame, model: LinearModel) -> DataFrame: ...

    @abstractmethod
    def _scores(self, predictions: DataFrame) -> DataFrame: ...

    def fit_and_test(self, readings: DataFrame) -> DataFrame:
        """Train on all but the latest day, save the model, and return predictions for that day."""
        hourly_stats = materialize(self._cells(readings), "hours")
        is_train = col("hour_start") < features.start_of_last_day(
            hourly_stats, "hour_start"
        )
        self.profiles.replace(
            features.group_sums(
                hourly_stats.filter(is_train), TIME_OF_WEEK, col("outcome")
            )
        )
        examples = features.with_next_hour_outcome(
            hourly_stats, "outcome", "actual"
        ).dropna(subset="actual")
        train_label = when(is_train, col("actual"))
        examples = materialize(self._featured(examples, train_label), "examples")
        model = self._fit(examples.filter(is_train))
        model.save(self._spark, self._weights_path)
        predictions = self._predicted(examples.filter(~is_train), model)
        self.report.replace(self._scores(predictions))
        return predictions

    def predict(self, readings: DataFrame) -> DataFrame:
        """Use the saved model to predict one hour ahead of each hour in `readings`."""
        examples = features.with_next_hour_outcome(
            self._cells(readings), "outcome", "actual"
        )
        examples = self._featured(examples, lit(None).cast("double"))
        return self._predicted(
            examples, LinearModel.load(self._spark, self._weights_path)
        )


class SpeedForecast(NextHourModel):
    """Forecasts the hour-over-hour change in mean speed."""

    # Clamp differences to this many km/h so that outliers don't dominate the fit.
    _LARGEST_CHANGE = 30.0

    def _change_to(self, name: str) -> Column:
        return clamp(
            col(name) - col("outcome"), -self._LARGEST_CHANGE, self._LARGEST_CHANGE
        )

    def _cells(self, readings: DataFrame) -> DataFrame:
        speed = col("current_speed")
        return hourly(
            filter_finite_speed(readings),
            avg(speed).alias("outcome"),
            features.recency_weighted_mean(speed).alias("closing"),
        )

    def _featured(self, examples: DataFrame, train_label: Column) -> DataFrame:
        examples = features.with_smoothed_group_mean(
            examples,
            self.profiles.read(),
            "usual",
            train_label,
            prior=col("outcome"),
            prior_rows=0.5,
        )
        return examples.withColumns(
            {
                "to_usual": self._change_to("usual"),
                "to_closing": self._change_to("closing"),
            }
        )

    def _fit(self, examples: DataFrame) -> LinearModel:
        return fit_regression(
            examples, ["to_usual", "to_closing"], self._change_to("actual")
        )

    def _predicted(self, examples: DataFrame, model: LinearModel) -> DataFrame:
        return examples.select(
            "location",
            "hour_start",
            col("outcome").alias("previous_speed"),
            col("actual").alias("actual_speed"),
            greatest(col("outcome") + model.score(), lit(0.0)).alias("predicted_speed"),
        )

    def _scores(self, predictions: DataFrame) -> DataFrame:
        return evaluation.mean_absolute_errors(
            predictions, "actual_speed", "predicted_speed", baseline="previous_speed"
        )


class OnsetRisk(NextHourModel):
    """Predicts the probability that a location with no HIGH reading this hour has one next hour."""

    _FEATURES = ("usual_odds", "headroom", "medium_share", "polling")

    def _cells(self, readings: DataFrame) -> DataFrame:
        headroom = least(
            finite_or_null("ratio") / THRESHOLDS.high_ratio,
            finite_or_null("current_speed") / THRESHOLDS.high_speed,
            lit(1 / THRESHOLDS.high_ratio),
        )
        is_medium = (col("congestion_level") == MEDIUM).cast("double")
        return hourly(
            filter_known_level(readings),
            F.max(is_high().cast("double")).alias("outcome"),
            features.recency_weighted_mean(greatest(headroom, lit(1.0))).alias(
                "headroom"
            ),
            features.recency_weighted_mean(is_medium).alias("medium_share"),
            log(count("*")).alias("polling"),
        )

    def _featured(self, examples: DataFrame, train_label: Column) -> DataFrame:
        jam_free = examples.filter(col("outcome") == 0)
        examples = features.with_smoothed_group_mean(
            jam_free,
            self.profiles.read(),
            "usual",
            train_label,
            prior=lit(0.1),
            prior_rows=1.0,
        )
        return examples.withColumn("usual_odds", log(col("usual") / (1 - col("usual"))))

    def _fit(self, examples: DataFrame) -> LinearModel:
        return fit_logistic(examples, self._FEATURES, col("actual") == 1)

    def _predicted(self, examples: DataFrame, model: LinearModel) -> DataFrame:
        return examples.select(
            "location",
            "hour_start",
            (col("actual") == 1).alias("jammed"),
            model.probability().alias("probability"),
        )

    def _scores(self, predictions: DataFrame) -> DataFrame:
        return evaluation.classification_metrics(predictions, "jammed", "probability")
