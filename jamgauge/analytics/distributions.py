"""Distribution statistics: exact speed quantiles per location and sketches for larger rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import is_high
from jamgauge.functions.numbers import is_finite
from jamgauge.operators.quantiles import (
    histogram,
    medians,
    medians_and_deviations,
    quantile,
    with_cumulative_counts,
    top_mean,
)
from jamgauge.operators.readings import (
    TIME_OF_WEEK,
    filter_dated,
    filter_finite_speed,
    filter_named,
    with_time_of_week,
)
from jamgauge.operators.skew import salted_join
from jamgauge.sources.scratch import materialize

# Limits the rank error to 0.1 percent.
SKETCH_ACCURACY = 1000
# At most 16 kB per sketch, for a standard error of 0.8 percent.
_HLL_BITS = 14
# Scales the median absolute deviation (MAD) to a standard deviation, assuming normality.
_MADS_PER_SIGMA = 1.4826


def compute_typical_speeds(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute the median (typical_speed) per location and time of week with enough readings."""
    speed_histogram = histogram(
        with_time_of_week(filter_finite_speed(readings)),
        TIME_OF_WEEK,
        col("current_speed"),
    )
    return medians(speed_histogram, TIME_OF_WEEK, "typical_speed", min_readings)


def compute_day_profiles(readings: DataFrame) -> DataFrame:
    """Compute speed quartiles and the share of HIGH readings per location, day type and hour."""
    valid_readings = with_time_of_week(filter_finite_speed(readings))
    quartiles = (
        with_cumulative_counts(
            histogram(valid_readings, TIME_OF_WEEK, col("current_speed")), TIME_OF_WEEK
        )
        .groupBy(*TIME_OF_WEEK)
        .agg(
            quantile(0.25).alias("p25_speed"),
            quantile(0.5).alias("median_speed"),
            quantile(0.75).alias("p75_speed"),
        )
    )
    counts = valid_readings.groupBy(*TIME_OF_WEEK).agg(
        count("*").alias("n_readings"),
        count_distinct(clock.to_date("event_ts")).alias("n_days"),
        count_if(is_high()).alias("n_high"),
    )
    return counts.join(quartiles, TIME_OF_WEEK).select(
        "location",
        when(col("weekend"), "weekend").otherwise("weekday").alias("day_type"),
        "hour_of_day",
        "n_readings",
        "n_days",
        "p25_speed",
        "median_speed",
        "p75_speed",
        (col("n_high") / col("n_readings")).alias("high_share"),
    )


def compute_travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Compute travel time relative to free flow per location: mean, p95 and worst-5% mean."""
    speed = col("current_speed")
    freeflow = col("freeflow_speed")
    valid_readings = filter_named(readings).filter(
        is_finite(speed) & is_finite(freeflow) & (speed > 0) & (freeflow > 0)
    )
    index_histogram = histogram(
        valid_readings, ["location"], greatest(try_divide(freeflow, speed), lit(1.0))
    )
    return (
        with_cumulative_counts(index_histogram, ["location"])
        .groupBy("location")
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum(col("n") * col("value")) / F.sum("n")).alias("travel_time_index"),
            quantile(0.95).alias("planning_time_index"),
            top_mean(one_in=20).alias("misery_index"),
        )
    )


def detect_speed_anomalies(
    readings: DataFrame, min_readings: int = 8, max_score: float = 3.5
) -> DataFrame:
    """Return readings with an extreme robust z-score for their location and time of week.

    The MAD has a floor of 1 km/h; otherwise any change at a stable location would be flagged.
    """
    valid_readings = with_time_of_week(filter_finite_speed(readings))
    speed_histogram = histogram(valid_readings, TIME_OF_WEEK, col("current_speed"))
    baselines = materialize(
        medians_and_deviations(speed_histogram, TIME_OF_WEEK, min_readings), "spreads"
    )
    robust_stddev = _MADS_PER_SIGMA * greatest("mad", lit(1.0))
    return (
        salted_join(valid_readings, baselines, TIME_OF_WEEK, spread_by="reading_id")
        .withColumnRenamed("median", "median_speed")
        .select(
            "reading_id", "location", "event_ts", "current_speed", "median_speed", "mad"
        )
        .withColumn(
            "score", (col("current_speed") - col("median_speed")) / robust_stddev
        )
        .filter(F.abs("score") > max_score)
    )


def estimate_speed_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds per location and network-wide."""
    percentiles = (15, 50, 85)
    estimates = percentile_approx(
        "current_speed", [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return (
        filter_named(readings)
        .filter(is_finite("current_speed"))
        .rollup("location")
        .agg(count("*").alias("n_readings"), estimates.alias("speeds"))
        .select(
            when(col("location").isNull(), "all").otherwise("location").alias("scope"),
            "location",
            "n_readings",
            *[
                col("speeds")[index].alias(f"p{p}_speed")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def build_hourly_location_sketches(readings: DataFrame) -> DataFrame:
    """Build hourly HyperLogLog sketches of all reporting locations and of HIGH locations."""
    return (
        filter_dated(readings)
        .groupBy(clock.time_bucket("event_ts", clock.HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("location", _HLL_BITS).alias("reporting"),
            hll_sketch_agg(when(is_high(), col("location")), _HLL_BITS).alias(
                "congested"
            ),
        )
        .withColumn("hour_start", clock.time_bucket_start("hour_start", clock.HOUR))
    )


def estimate_distinct_locations(
    sketches: DataFrame, period: str, period_seconds: int
) -> DataFrame:
    """Merge hourly sketches to estimate reporting and congested locations per whole-hour period."""
    start = clock.time_bucket_start(
        clock.time_bucket("hour_start", period_seconds), period_seconds
    )
    return sketches.groupBy(
        lit(period).alias("period"), start.alias("period_start")
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        hll_sketch_estimate(hll_union_agg("reporting")).alias("n_reporting"),
        hll_sketch_estimate(hll_union_agg("congested")).alias("n_congested"),
    )
