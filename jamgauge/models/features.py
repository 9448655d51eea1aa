"""Shared feature engineering: train/test cutoff, smoothed group means and next-hour labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lead, lit, minute, when

from jamgauge.functions import clock
from jamgauge.operators.readings import with_time_of_week

_RECENCY_MINUTES = 8


def start_of_last_day(df: DataFrame, time_col: str) -> Column:
    """Return the start of the latest day as a literal. Models train on data before this cutoff."""
    return lit(df.agg(clock.to_date(F.max(time_col))).first()[0]).cast("timestamp_ntz")


def group_sums(train_df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute the per-group training sum and count used by `with_smoothed_group_mean`."""
    return train_df.groupBy(*keys).agg(
        F.sum(value).alias("group_sum"), F.count(value).alias("group_count")
    )


def with_smoothed_group_mean(
    df: DataFrame,
    group_stats: DataFrame,
    output_col: str,
    row_value: Column,
    prior: Column,
    prior_rows: float,
) -> DataFrame:
    """Add the leave-one-out group mean, smoothed towards `prior` with pseudo-count `prior_rows`.

    `row_value` is the row's own contribution to `group_stats`, or null. It is excluded to prevent
    target leakage, which would make the model rely too heavily on this feature.
    """
    total = coalesce("group_sum", lit(0)) - coalesce(row_value, lit(0))
    count = coalesce("group_count", lit(0)) - row_value.isNotNull().cast("int")
    return (
        df.join(
            group_stats, group_stats.drop("group_sum", "group_count").columns, "left"
        )
        .withColumn(output_col, (total + prior * prior_rows) / (count + prior_rows))
        .drop("group_sum", "group_count")
    )


def recency_weighted_mean(value: Column) -> Column:
    """Aggregate an hour's readings into an exponentially weighted mean favouring the latest."""
    weight = when(value.isNotNull(), exp((minute("event_ts") - 60) / _RECENCY_MINUTES))
    return F.sum(value * weight) / F.sum(weight)


def with_next_hour_outcome(
    hourly_df: DataFrame, outcome_col: str, output_col: str
) -> DataFrame:
    """Shift `hourly` rows forward one hour and add that hour's outcome if it has readings."""
    window_spec = Window.partitionBy("location").orderBy("hour_start")
    next_hour = col("hour_start") + clock.interval(clock.HOUR)
    has_next_hour = lead("hour_start").over(window_spec) == next_hour
    labelled = hourly_df.withColumn(
        output_col, when(has_next_hour, lead(outcome_col).over(window_spec))
    )
    return with_time_of_week(labelled.withColumn("hour_start", next_hour), "hour_start")
