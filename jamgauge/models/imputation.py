"""Impute hourly speeds for locations with missing readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    hour,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.numbers import clamp
from jamgauge.models import evaluation
from jamgauge.models.linear import fit_regression
from jamgauge.operators.readings import hourly, filter_finite_speed, with_time_of_week
from jamgauge.sources.scratch import materialize
from jamgauge.sources.table import Table

_HOLDOUT_MODULUS = 10
# Clamp deviations to this many km/h so that outliers don't dominate the fit.
_MAX_DEVIATION = 80.0


def _build_expected_grid(hourly_speeds: DataFrame) -> DataFrame:
    """Build the location-hour grid with `expected` = location mean * network-wide hourly factor."""
    known_speed = col("known")
    location_means = materialize(
        hourly_speeds.groupBy("location").agg(avg(known_speed).alias("place_mean")),
        "means",
    )
    network_totals = (
        hourly_speeds.join(location_means, "location")
        .groupBy("hour_start")
        .agg(
            F.sum(known_speed).alias("seen"),
            F.sum(when(known_speed.isNotNull(), col("place_mean"))).alias("usual"),
        )
    )
    factor = coalesce(clamp(try_divide("seen", "usual"), 0.0, 3.0), lit(1.0)).alias(
        "factor"
    )
    # The array has one entry per hour of history, regardless of location or reading counts.
    hourly_factors = network_totals.agg(
        collect_list(struct("hour_start", factor))
    ).scalar()
    global_mean = hourly_speeds.agg(avg(known_speed)).scalar()
    return (
        location_means.repartition(
            hourly_speeds.sparkSession.sparkContext.defaultParallelism, "location"
        )
        .withColumn("place_mean", coalesce("place_mean", global_mean, lit(0.0)))
        .withColumn("hours", hourly_factors)
        .select("location", "place_mean", inline("hours"))
        .withColumn("expected", col("place_mean") * col("factor"))
    )


def _leave_one_out_mean(value: Column, *keys: str) -> Column:
    """Return the mean per location and `keys`, excluding the current row and shrunk towards 0."""
    window = Window.partitionBy("location", *keys)
    total = coalesce(F.sum(value).over(window), lit(0.0)) - coalesce(value, lit(0.0))
    return total / (count(value).over(window) + value.isNull().cast("int"))


def _value_at_offset(value: Column, hours: int) -> Column:
    seconds = hours * clock.HOUR
    window = Window.partitionBy("location").orderBy(
        clock.to_whole_seconds("hour_start")
    )
    return coalesce(F.max(value).over(window.rangeBetween(seconds, seconds)), lit(0.0))


def _build_feature_grid(hourly_speeds: DataFrame) -> DataFrame:
    """Build the expected grid with a `deviation` label where known and features from other hours."""
    deviation = col("deviation")
    residual = deviation - col("same_kind_of_day")
    return (
        with_time_of_week(_build_expected_grid(hourly_speeds), "hour_start")
        .join(hourly_speeds, ["location", "hour_start"], "left")
        .fillna(False, ["held_out"])
        .withColumn(
            "deviation",
            clamp(col("known") - col("expected"), -_MAX_DEVIATION, _MAX_DEVIATION),
        )
        .withColumn(
            "same_kind_of_day", _leave_one_out_mean(deviation, "hour_of_day", "weekend")
        )
        .withColumn("any_day", _leave_one_out_mean(deviation, "hour_of_day"))
        .withColumns(
            {
                "before": _value_at_offset(residual, -1),
                "after": _value_at_offset(residual, 1),
            }
        )
    )


def impute(readings: DataFrame, output: str) -> DataFrame:
    """Estimate the speed for every location and hour, evaluating on a fixed 10% holdout.

    The baseline follows the network-wide hourly pattern. A single regression across all locations
    adjusts it using the location's deviation at the same hour on other days and the residuals of
    the adjacent hours. Writes `weights` and the error `report` under `output`.
    """
    spark = readings.sparkSession
    split_key = length("location") + dayofmonth("hour_start") + hour("hour_start")
    hourly_speeds = hourly(
        filter_finite_speed(readings), avg("current_speed").alias("observed_speed")
    )
    hourly_speeds = hourly_speeds.select(
        "location",
        "hour_start",
        "observed_speed",
        (split_key % _HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    hourly_speeds = materialize(hourly_speeds, "hours").withColumn(
        "known", when(~col("held_out"), col("observed_speed"))
    )

    grid = materialize(_build_feature_grid(hourly_speeds), "grid")
    deviation = col("deviation")
    feature_cols = ["same_kind_of_day", "any_day", "before", "after"]
    model = fit_regression(grid.filter(deviation.isNotNull()), feature_cols, deviation)
    model.save(spark, f"{output}/weights")

    estimates = grid.withColumn("estimated_speed", col("expected") + model.score())
    Table(spark, f"{output}/report").replace(
        evaluation.mean_absolute_errors(
            estimates.filter("held_out"),
            "observed_speed",
            "estimated_speed",
            "place_mean",
        )
    )
    return estimates.select(
        "location", "hour_start", "observed_speed", "held_out", "estimated_speed"
    )
