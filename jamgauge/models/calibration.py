"""Per-location calibration of congestion thresholds.

Fixed thresholds always flag a lane that never exceeds 11 km/h, and miss a motorway at two thirds of
its normal speed. Thresholds are therefore fractions of each location's free-flow speed and ratio.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from jamgauge.functions.numbers import clamp
from jamgauge.operators.readings import filter_named
from jamgauge.rules import PLAUSIBLE_KMH, THRESHOLDS

_FREE_FLOW_QUANTILE = 0.85
# Minimum gap between two regimes, as a fraction of free-flow speed. Smaller gaps count as noise.
_MIN_REGIME_SEPARATION = 0.2
_HIGH_SHARE_BOUNDS = (0.45, 0.8)
# Weight of the default fraction, as a pseudo-count of readings.
_PRIOR_READINGS = 100


def _build_histogram(readings: DataFrame) -> DataFrame:
    """Count readings by location, speed (rounded to 0.1 km/h) and ratio (to three decimals).

    Binning bounds the rows per location regardless of history length, so later steps can use plain
    window functions. Thresholds are fitted on `n`, which counts only readings with nonzero speed.
    """
    speed = rint(col("current_speed") * 10) / 10
    ratio = rint(col("ratio") * 1000) / 1000
    return (
        filter_named(readings)
        .filter(speed.between(*PLAUSIBLE_KMH) & ratio.between(0, 1))
        .groupBy("location", speed.alias("speed"), ratio.alias("ratio"))
        .count()
        .withColumn("n", when(col("speed") > 0, col("count")).otherwise(0))
    )


def _with_free_flow_quantile(counts: DataFrame, signal: str) -> DataFrame:
    """Add flowing_speed or flowing_ratio, an upper quantile of the location's values."""
    by_location = Window.partitionBy("location")
    reaches_quantile = F.sum("n").over(
        by_location.orderBy(signal)
    ) >= _FREE_FLOW_QUANTILE * col("n_readings")
    output_col = f"flowing_{signal}"
    upper_tail = counts.withColumn(
        output_col, when(reaches_quantile & (col("n") > 0), col(signal))
    )
    return upper_tail.withColumn(output_col, F.min(output_col).over(by_location))


def _with_otsu_threshold(counts: DataFrame) -> DataFrame:
    """Add `split`, each location's Otsu threshold as a fraction of its free-flow speed."""
    by_location = Window.partitionBy("location")
    cumulative = by_location.orderBy("speed")
    weighted_speed = col("n") * least(col("speed") / col("flowing_speed"), lit(1.0))
    n_slow = F.sum("n").over(cumulative).cast("double")
    slow_sum = F.sum(weighted_speed).over(cumulative)
    n_fast = col("n_readings") - n_slow
    fast_sum = F.sum(weighted_speed).over(by_location) - slow_sum
    candidates = counts.withColumns(
        {
            "balance": n_slow * n_fast,
            "slow_mean": try_divide(slow_sum, n_slow),
            "fast_mean": try_divide(fast_sum, n_fast),
        }
    )
    gap = col("fast_mean") - col("slow_mean")
    midpoint = when(gap >= _MIN_REGIME_SEPARATION, col("slow_mean") + gap / 2).alias(
        "split"
    )
    best = F.max(struct(col("balance") * gap**2, midpoint)).over(by_location)
    return candidates.withColumn("split", best["split"])


def _threshold_columns() -> dict[str, Column]:
    prior = THRESHOLDS.high_ratio
    n = col("n_readings")
    estimate = coalesce(clamp(col("split"), *_HIGH_SHARE_BOUNDS), lit(prior))
    high_fraction = prior + (estimate - prior) * n / (n + _PRIOR_READINGS)
    fractions = {"high": high_fraction, "medium": (1 + high_fraction) / 2}
    thresholds = {}
    for name, default in asdict(THRESHOLDS).items():
        level, signal = name.split("_")
        fitted = fractions[level] * col(f"flowing_{signal}")
        thresholds[name] = when(col("calibrated"), fitted).otherwise(default)
    return thresholds


def _high_share(
    speed_threshold: Column | float, ratio_threshold: Column | float
) -> Column:
    is_high = (col("speed") < speed_threshold) | (col("ratio") < ratio_threshold)
    return F.sum(col("count") * is_high.cast("int")) / F.sum("count")


def calibrate(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Return four thresholds per location, and its share of HIGH readings before and after.

    The HIGH threshold moves from the default towards the split between congested and free-flow
    speeds as the sample grows. MEDIUM lies halfway between HIGH and free flow. Locations with too
    few readings keep the defaults.
    """
    n_readings = F.sum("n").over(Window.partitionBy("location"))
    thresholds = _threshold_columns()
    return (
        _build_histogram(readings)
        .withColumn("n_readings", n_readings)
        .transform(_with_free_flow_quantile, "ratio")
        .transform(_with_free_flow_quantile, "speed")
        .transform(_with_otsu_threshold)
        .withColumn("calibrated", col("n_readings") >= min_readings)
        .withColumns(thresholds)
        .groupBy(
            "location",
            "n_readings",
            "flowing_speed",
            "flowing_ratio",
            "calibrated",
            *thresholds,
        )
        .agg(
            _high_share(THRESHOLDS.high_speed, THRESHOLDS.high_ratio).alias(
                "high_share_before"
            ),
            _high_share(col("high_speed"), col("high_ratio")).alias("high_share_after"),
        )
    )
