"""Predict the duration of a traffic jam at its onset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, log, when

from jamgauge.analytics import levels
from jamgauge.functions import clock
from jamgauge.functions.numbers import clamp
from jamgauge.models import evaluation, features
from jamgauge.models.linear import fit_regression
from jamgauge.operators.quantiles import histogram, medians
from jamgauge.operators.readings import TIME_OF_WEEK, with_time_of_week
from jamgauge.sources.scratch import materialize
from jamgauge.sources.table import Table

_GROUPINGS = {
    "at_place": ["location"],
    "at_time": ["weekend", "hour_of_day"],
    "at_place_and_time": TIME_OF_WEEK,
}
_DEFAULT_DURATION_MINUTES = 30.0
_MAX_LOG_FACTOR = math.log(100)


def fit_and_test(readings: DataFrame, output: str) -> DataFrame:
    """Train on jams that cleared before the latest day and predict those that start on that day.

    Durations are skewed, so the label is log(duration / median). The features are smoothed label
    means by location, by time of week, and by both. Writes the model tables and a `report`
    comparing against a constant median baseline under `output`.
    """
    spark = readings.sparkSession
    minutes = col("actual_minutes")
    seconds = clock.seconds_between("start_ts", "cleared_at")
    jams = (
        levels.find_jam_episodes(readings)
        .filter(col("cleared_at").isNotNull())
        .select("location", "start_ts", "cleared_at")
        .withColumn("actual_minutes", seconds / clock.MINUTE)
    )
    jams = with_time_of_week(materialize(jams, "jams"), "start_ts")
    test_start = features.start_of_last_day(readings, "event_ts")
    is_train = col("cleared_at") < test_start

    median = medians(
        histogram(jams.filter(is_train), [], minutes), [], "median"
    ).first()[0]
    median = median or _DEFAULT_DURATION_MINUTES
    label = log(minutes / median)
    examples = jams
    for name, keys in _GROUPINGS.items():
        label_sums = features.group_sums(jams.filter(is_train), keys, label)
        label_sums = Table(spark, f"{output}/{name}").replace(label_sums).read()
        examples = features.with_smoothed_group_mean(
            examples,
            label_sums,
            name,
            when(is_train, label),
            prior=lit(0.0),
            prior_rows=1.0,
        )
    examples = materialize(examples, "examples")
    model = fit_regression(examples.filter(is_train), list(_GROUPINGS), label)
    model.save(spark, f"{output}/weights")

    factor = exp(clamp(model.score(), -_MAX_LOG_FACTOR, _MAX_LOG_FACTOR))
    predictions = examples.filter(col("start_ts") >= test_start).select(
        "location", "start_ts", minutes, (median * factor).alias("predicted_minutes")
    )
    report = evaluation.mean_absolute_errors(
        predictions.withColumn("median", lit(median)),
        "actual_minutes",
        "predicted_minutes",
        "median",
    )
    Table(spark, f"{output}/report").replace(
        report.withColumn("median_minutes", lit(median))
    )
    return predictions
