"""Roll-ups and rankings of the stored history. None of them deduplicates readings."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    hour,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import congestion_level, is_high, level_counts
from jamgauge.functions.numbers import finite_or_null
from jamgauge.operators.ranking import top_per_group
from jamgauge.operators.readings import (
    filter_classifiable,
    filter_dated,
    filter_known_level,
)
from jamgauge.operators.series import reduce_hot_keys, slice_hot_keys
from jamgauge.operators.skew import num_tasks_for
from jamgauge.rules import HIGH, LOW, THRESHOLDS, Thresholds

RATIO_THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7)
SPEED_THRESHOLDS = (8, 10, 12, 14, 16)

_QUARTER_HOUR = 15 * clock.MINUTE
_QUARTERS_PER_HOUR = 4
_QUARTERS_PER_HALF_DAY = 48


def compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute counts and means per location and hour; `weighted_speed` is confidence-weighted."""
    speed = finite_or_null("current_speed")
    weight = when(
        speed.isNotNull() & (col("confidence") > 0), finite_or_null("confidence")
    )
    return (
        filter_dated(readings)
        .groupBy(
            "location", clock.time_bucket("event_ts", clock.HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("n_readings"),
            *level_counts(),
            avg(speed).alias("avg_speed"),
            F.min(speed).alias("min_speed"),
            avg(finite_or_null("ratio")).alias("avg_ratio"),
            avg("vehicles").alias("avg_vehicles"),
            (F.sum(speed * weight) / F.sum(weight)).alias("weighted_speed"),
        )
        .withColumn("hour_start", clock.time_bucket_start("hour_start", clock.HOUR))
    )


def _aggregate_by_location_day(readings: DataFrame) -> DataFrame:
    return (
        filter_known_level(readings)
        .groupBy("location", clock.to_date("event_ts").alias("day"))
        .agg(
            count("*").alias("n_readings"),
            *level_counts(),
            F.sum(finite_or_null("current_speed")).alias("speeds"),
            count(finite_or_null("current_speed")).alias("n_speeds"),
        )
    )


def compute_daily_levels(readings: DataFrame) -> DataFrame:
    """Count congestion levels per location and day, with subtotals for each and a grand total."""
    scopes = lit(["location_day", "location", "day", "all"])
    count_cols = ["n_readings", "n_high", "n_medium", "n_low"]
    return (
        _aggregate_by_location_day(readings)
        .withColumn("congested", when(col("n_high") > 0, col("location")))
        .cube("location", "day")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            *[F.sum(name).alias(name) for name in count_cols],
            count_distinct("congested").alias("n_congested_locations"),
            try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("avg_speed"),
        )
        .select(
            "scope",
            "location",
            "day",
            *count_cols,
            "n_congested_locations",
            "avg_speed",
        )
    )


def rank_worst_daily_locations(
    readings: DataFrame, top_n: int = 10, min_readings: int = 10
) -> DataFrame:
    """Return each day's `top_n` locations by share of HIGH readings."""
    candidates = (
        _aggregate_by_location_day(readings)
        .filter((col("n_readings") >= min_readings) & (col("n_high") > 0))
        .withColumn("high_share", col("n_high") / col("n_readings"))
    )
    order_by = [desc("high_share"), desc("n_readings"), "location"]
    return top_per_group(candidates, ["day"], order_by, top_n).select(
        "day", "rank", "location", "n_readings", "n_high", "high_share"
    )


def find_recurring_bottlenecks(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find (location, hour of day) pairs with at least 50% HIGH readings on most weekdays."""
    daily_status = (
        filter_known_level(readings)
        .filter(~clock.is_weekend("event_ts"))
        .groupBy(
            "location",
            hour("event_ts").alias("hour_of_day"),
            clock.to_date("event_ts").alias("day"),
        )
        .agg((2 * count_if(is_high()) >= count("*")).alias("jammed"))
    )
    window = Window.partitionBy("location", "hour_of_day").orderBy("day")
    is_jammed = col("jammed")
    row_num = col("number")
    days_jammed = col("days_jammed")
    last_uncongested_row = F.max(when(is_jammed, 0).otherwise(row_num)).over(window)
    return (
        daily_status.withColumn("number", row_number().over(window).cast("bigint"))
        .withColumn("streak", row_num - last_uncongested_row)
        .groupBy("location", "hour_of_day")
        .agg(
            count("*").alias("days_observed"),
            count_if(is_jammed).alias("days_jammed"),
            F.max("streak").alias("longest_streak"),
            F.max(when(is_jammed, col("day"))).alias("last_jammed"),
        )
        .filter((days_jammed >= min_days) & (2 * days_jammed > col("days_observed")))
    )


def count_congestion_causes(
    readings: DataFrame, limits: Thresholds = THRESHOLDS
) -> DataFrame:
    """Count readings per location and level with speed, ratio or both below its thresholds."""
    speed = col("current_speed")
    ratio = col("ratio")
    is_high_level = col("level") == HIGH
    is_low_speed = (
        speed < when(is_high_level, limits.high_speed).otherwise(limits.medium_speed)
    ).eqNullSafe(True)
    is_low_ratio = ratio < when(is_high_level, limits.high_ratio).otherwise(
        limits.medium_ratio
    )
    return (
        filter_classifiable(readings)
        .withColumn("level", congestion_level(speed, ratio, limits))
        .filter(col("level") != LOW)
        .groupBy("location", "level")
        .agg(
            count("*").alias("n_readings"),
            count_if(is_low_speed & ~is_low_ratio).alias("n_speed_only"),
            count_if(~is_low_speed & is_low_ratio).alias("n_ratio_only"),
            count_if(is_low_speed & is_low_ratio).alias("n_both"),
        )
    )


def _floor_to_threshold(value: Column, thresholds: Sequence[float]) -> Column:
    """Round `value` down to a threshold (or -inf), preserving every `value < threshold` result."""
    bounds = [float("-inf"), *sorted(thresholds)]
    cases = [
        when(value < upper, float(lower)) for lower, upper in itertools.pairwise(bounds)
    ]
    return coalesce(*cases, lit(float(bounds[-1])))


def threshold_sensitivity(
    readings: DataFrame,
    ratio_thresholds: Sequence[float] = RATIO_THRESHOLDS,
    speed_thresholds: Sequence[int] = SPEED_THRESHOLDS,
    baseline: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Count HIGH readings and locations for each threshold pair and compare with the baseline.

    Readings are pre-aggregated by threshold interval, so only the counts are exploded across pairs.
    """
    bucket_counts = (
        filter_classifiable(readings)
        .groupBy(
            "location",
            _floor_to_threshold(
                col("ratio"), [*ratio_thresholds, baseline.high_ratio]
            ).alias("ratio"),
            _floor_to_threshold(
                col("current_speed"), [*speed_thresholds, baseline.high_speed]
            ).alias("speed"),
        )
        .count()
    )
    # A zero-count row ensures that every threshold pair appears even when the input is empty.
    empty_bucket = readings.sparkSession.range(1, numPartitions=1).toDF("count")
    ratio, speed = col("ratio"), col("speed")
    is_candidate_high = (ratio < col("ratio_cut")) | (speed < col("speed_cut"))
    is_baseline_high = (ratio < baseline.high_ratio) | (speed < baseline.high_speed)

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        bucket_counts.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("ratio_cut", explode(lit(sorted(set(ratio_thresholds)))))
        .withColumn("speed_cut", explode(lit(sorted(set(speed_thresholds)))))
        .groupBy("ratio_cut", "speed_cut")
        .agg(
            count_readings_if(is_candidate_high).alias("n_high"),
            count_distinct(when(is_candidate_high, col("location"))).alias(
                "n_high_locations"
            ),
            count_readings_if(is_candidate_high & ~is_baseline_high).alias("n_gained"),
            count_readings_if(~is_candidate_high & is_baseline_high).alias("n_lost"),
        )
    )


def peak_hours(readings: DataFrame) -> DataFrame:
    """Find the 60-minute window with the highest mean vehicle count per location and half day.

    Windows slide by 15 minutes. Only hot keys are pre-aggregated before the shuffle. Other
    locations have about one reading per 15-minute bucket, so a map-side aggregation would hold all
    of the scanned rows in memory.
    """
    quarter = col("quarter")
    sum_exprs = [F.sum(name).alias(name) for name in ("n_readings", "vehicles")]
    bucketed = (
        filter_dated(readings)
        .filter(col("vehicles") > 0)
        .withColumns(
            {
                "quarter": clock.time_bucket("event_ts", _QUARTER_HOUR),
                "n_readings": lit(1),
            }
        )
        .select("location", "quarter", "n_readings", "vehicles")
    )
    bucketed = reduce_hot_keys(
        slice_hot_keys(bucketed, ["location"], position=lit(0)),
        lambda hot_rows: hot_rows.groupBy("location", "slice", "quarter").agg(
            *sum_exprs
        ),
    )
    quarter_totals = (
        bucketed.withColumn("half_day", floor(quarter / _QUARTERS_PER_HALF_DAY))
        .repartition(num_tasks_for(readings), "location", "half_day")
        .groupBy("location", "half_day", "quarter")
        .agg(*sum_exprs)
    )
    half_day_start = col("half_day") * _QUARTERS_PER_HALF_DAY
    window_starts = sequence(
        greatest(quarter - _QUARTERS_PER_HOUR + 1, half_day_start),
        least(quarter, half_day_start + _QUARTERS_PER_HALF_DAY - _QUARTERS_PER_HOUR),
    )
    candidates = (
        quarter_totals.withColumn("start", explode(window_starts))
        .groupBy("location", "half_day", "start")
        .agg(*sum_exprs)
        .filter(col("n_readings") >= 2)
        .withColumn("avg_vehicles", col("vehicles") / col("n_readings"))
    )
    order_by = [desc("avg_vehicles"), "start"]
    peaks = top_per_group(candidates, ["location", "half_day"], order_by, 1)
    peak_start = clock.time_bucket_start("start", _QUARTER_HOUR)
    return peaks.select(
        "location",
        clock.to_date(peak_start).alias("day"),
        when(hour(peak_start) < 12, "am").otherwise("pm").alias("period"),
        peak_start.alias("peak_start"),
        "n_readings",
        "avg_vehicles",
    )
