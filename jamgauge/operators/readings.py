"""Common filters and transformations that prepare stored readings for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, hour, lead, max_by

from jamgauge.functions import clock
from jamgauge.functions.numbers import is_finite
from jamgauge.operators.barrier import with_columns_barrier
from jamgauge.operators.series import reduce_hot_keys, slice_keys, slice_hot_keys
from jamgauge.rules import LEVELS, PLAUSIBLE_KMH

TIME_OF_WEEK = ["location", "weekend", "hour_of_day"]


def filter_named(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-empty location. Location names are always matched exactly."""
    return readings.filter(col("location") != "")


def filter_dated(readings: DataFrame) -> DataFrame:
    """Keep readings with a location and an event time."""
    return filter_named(readings).filter(col("event_ts").isNotNull())


def filter_known_level(readings: DataFrame) -> DataFrame:
    """Keep dated readings whose stored congestion level is one of the three known levels."""
    return filter_dated(readings).filter(col("congestion_level").isin(*LEVELS))


def filter_finite_speed(readings: DataFrame) -> DataFrame:
    """Keep dated readings with a finite speed."""
    return filter_dated(readings).filter(is_finite("current_speed"))


def filter_plausible(readings: DataFrame) -> DataFrame:
    """Keep dated readings with both speeds in the plausible range and a positive free-flow speed."""
    speed = col("current_speed")
    freeflow = col("freeflow_speed")
    in_range = speed.between(*PLAUSIBLE_KMH) & freeflow.between(*PLAUSIBLE_KMH)
    return filter_dated(readings).filter(in_range & (freeflow > 0))


def filter_classifiable(readings: DataFrame) -> DataFrame:
    """Keep readings that the analyzer would accept."""
    return filter_named(readings).filter(
        (col("vehicles") > 0) & col("ratio").isNotNull()
    )


def filter_displayable(readings: DataFrame) -> DataFrame:
    """Keep readings that the dashboard would use."""
    return filter_named(readings).filter(col("vehicles").isNotNull())


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add event_ts, parsed from the `timestamp` string, or null if it is invalid."""
    return with_columns_barrier(readings, event_ts=clock.parse_iso("timestamp"))


def with_time_of_week(readings: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """Add `weekend` and `hour_of_day`, used to group a location's comparable readings."""
    return readings.withColumns(
        {"weekend": clock.is_weekend(time_col), "hour_of_day": hour(time_col)}
    )


def hourly(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by location and hour_start, and add that hour's time-of-week columns.

    A location has at most 24 such rows a day however often it reports, so unsliced windows are safe.
    """
    grouped = readings.groupBy(
        "location", clock.time_bucket("event_ts", clock.HOUR).alias("hour_start")
    )
    aggregated = grouped.agg(*aggregates).withColumn(
        "hour_start", clock.time_bucket_start("hour_start", clock.HOUR)
    )
    return with_time_of_week(aggregated, "hour_start")


def build_timeline(readings: DataFrame, **values: Column) -> DataFrame:
    """Deduplicate to one row per location and event time, for the operators in `series`.

    Values come from the most recently loaded reading. Deduplication reuses the sort that those
    operators need anyway. Slicing by time can't split a hot location's duplicates, so they are
    pre-aggregated before the shuffle.
    """

    def keep_last_loaded(hot_rows: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "loaded").alias(name) for name in ("loaded", *values)
        ]
        return hot_rows.groupBy("location", "slice", "event_ts").agg(*latest_values)

    df = readings.withColumns({"loaded": col("reading_id"), **values})
    df = df.select("location", "event_ts", "loaded", *values)
    series = slice_hot_keys(df, ["location"], clock.to_fractional_days("event_ts"))
    window = Window.partitionBy(*slice_keys(series, ["location"])).orderBy(
        "event_ts", "loaded"
    )
    return (
        reduce_hot_keys(series, keep_last_loaded)
        .withColumn("resent", lead("event_ts").over(window).eqNullSafe(col("event_ts")))
        .filter(~col("resent"))
        .drop("loaded", "resent")
    )
