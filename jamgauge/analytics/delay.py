"""Congestion delay metrics per location, network-wide and during road works.

All metrics use hourly means per location, so frequently polled locations aren't overweighted.
They are derived from speeds only, since stored ratios and vehicle counts may be inconsistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import estimated_vehicles, speed_ratio
from jamgauge.operators.readings import hourly, filter_plausible

# A location's baseline free-flow speed is the highest value observed in at least this many hours.
_MIN_FREEFLOW_HOURS = 3
# A free-flow speed below this fraction of the baseline indicates road works.
_ROAD_WORKS_SPEED_RATIO = 0.9


def _speed_ratio_column() -> Column:
    return speed_ratio(col("current_speed"), col("freeflow_speed"))


def lost_hours(readings: DataFrame) -> DataFrame:
    """Compute total vehicle-hours and vehicle-hours of delay per location and day.

    At speed ratio r, each vehicle loses a fraction 1 - r of its time relative to free flow. Hours
    without readings are excluded; hours_observed reports the coverage.
    """
    ratio = col("ratio")
    hourly_stats = hourly(
        filter_plausible(readings).withColumn("ratio", _speed_ratio_column()),
        avg(estimated_vehicles(ratio)).alias("present"),
        avg(estimated_vehicles(ratio) * (1 - ratio)).alias("delayed"),
    )
    return hourly_stats.groupBy(
        "location", clock.to_date("hour_start").alias("day")
    ).agg(
        count("*").alias("hours_observed"),
        F.sum("present").alias("vehicle_hours"),
        F.sum("delayed").alias("lost_hours"),
        (F.sum("delayed") / F.sum("present")).alias("lost_share"),
    )


def compute_congestion_index(readings: DataFrame) -> DataFrame:
    """Compute the hourly network-wide percentage increase in travel time over free flow.

    usual_percent is the mean for the same hour on other days of the same type (weekday or weekend).
    """
    index = col("extra_percent")
    time_of_week_window = Window.partitionBy("weekend", "hour_of_day")
    other_days_sum = F.sum(index).over(time_of_week_window) - zeroifnull(index)
    other_days_count = count(index).over(time_of_week_window) - index.isNotNull().cast(
        "int"
    )
    return (
        hourly(filter_plausible(readings), avg(_speed_ratio_column()).alias("ratio"))
        .groupBy("hour_start", "weekend", "hour_of_day")
        .agg(
            count("*").alias("n_locations"),
            (try_divide(lit(100.0), avg("ratio")) - 100).alias("extra_percent"),
        )
        .withColumn("usual_percent", try_divide(other_days_sum, other_days_count))
        .drop("weekend", "hour_of_day")
    )


def detect_road_works(readings: DataFrame, min_hours: int = 2) -> DataFrame:
    """Detect periods of reduced free-flow speed per location and measure their impact on speed.

    speed_change compares each hour with the location's mean for that hour of day outside road
    works. Hours without readings don't end a period.
    """
    freeflow = col("freeflow")
    has_road_works = col("works")
    location_window = Window.partitionBy("location")
    hour_window = Window.partitionBy("location", "hour_of_day")
    baseline_candidate = when(col("hours_shown") >= _MIN_FREEFLOW_HOURS, freeflow)
    hourly_stats = hourly(
        filter_plausible(readings),
        avg("current_speed").alias("speed"),
        F.max("freeflow_speed").alias("freeflow"),
    )
    return (
        hourly_stats.repartition("location")
        .withColumn(
            "hours_shown", count("*").over(Window.partitionBy("location", freeflow))
        )
        .withColumn("full_freeflow", F.max(baseline_candidate).over(location_window))
        .withColumn("works", freeflow < _ROAD_WORKS_SPEED_RATIO * col("full_freeflow"))
        .withColumn(
            "normal_speed", avg(when(~has_road_works, col("speed"))).over(hour_window)
        )
        .withColumn(
            "spell",
            count_if(~has_road_works).over(location_window.orderBy("hour_start")),
        )
        .filter(has_road_works)
        .groupBy("location", "spell")
        .agg(
            F.min("hour_start").alias("start_ts"),
            (F.max("hour_start") + clock.interval(clock.HOUR)).alias("end_ts"),
            count("*").alias("hours_observed"),
            F.max("full_freeflow").alias("full_freeflow"),
            avg(freeflow).alias("works_freeflow"),
            avg("speed").alias("avg_speed"),
            avg(col("speed") - col("normal_speed")).alias("speed_change"),
        )
        .filter(col("hours_observed") >= min_hours)
        .drop("spell")
    )
