"""Per-location speed time series: smoothing, resampling and change detection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    floor,
    greatest,
    lag,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.numbers import finite_or_null, is_finite
from jamgauge.operators.readings import (
    filter_dated,
    filter_finite_speed,
    build_timeline,
)
from jamgauge.operators.series import (
    RunningAggregate,
    is_sliced,
    with_running_aggregates,
    runs,
    steps,
)
from jamgauge.operators.trailing import trailing_sums
from jamgauge.rules import STALE_SECONDS
from jamgauge.sources.scratch import materialize

# A slowdown starts at _SLOWDOWN_MIN_START_KMH or above, drops to at most _SLOWDOWN_RATIO of its
# starting speed, and ends when the speed recovers to _RECOVERY_RATIO of the starting speed.
_SLOWDOWN_MIN_START_KMH = 20.0
_SLOWDOWN_RATIO = 0.5
_RECOVERY_RATIO = 0.75
# Must be below 1 / _RECOVERY_RATIO but is otherwise arbitrary; see `sudden_slowdowns`.
_SPEED_BAND_FACTOR = 1.3


def build_freeflow_versions(readings: DataFrame) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) of each location's free-flow speed.

    A version stays valid until a reading has a different value, regardless of reporting gaps.
    """
    freeflow = col("freeflow_speed")
    valid_readings = filter_dated(readings).filter(is_finite(freeflow) & (freeflow > 0))
    freeflow_runs = runs(
        build_timeline(valid_readings, freeflow_speed=freeflow), "freeflow_speed"
    )
    if is_sliced(freeflow_runs):
        freeflow_runs = materialize(freeflow_runs, "runs")
    with_increment = freeflow_runs.withColumn("one", lit(1))
    return with_running_aggregates(
        with_increment,
        ["location"],
        ["start_ts"],
        version=RunningAggregate("sum", "one"),
    ).select(
        "location",
        "version",
        "freeflow_speed",
        col("start_ts").alias("valid_from"),
        col("next_ts").alias("valid_to"),
        "n_readings",
    )


def resampled(readings: DataFrame, step_seconds: int = 10 * clock.MINUTE) -> DataFrame:
    """Resample speeds to a regular grid, interpolating between readings at most an hour apart.

    Only the first and last readings in each time bucket affect the result. Selecting them leaves
    one row per location and bucket at any reporting frequency, so a plain window is safe from skew.
    """
    speed = col("current_speed").alias("speed")
    # At both ends of a bucket, break timestamp ties in favour of the reading loaded last.
    bucket_bounds = (
        filter_finite_speed(readings)
        .groupBy("location", clock.time_bucket("event_ts", step_seconds).alias("step"))
        .agg(
            F.min(struct("event_ts", bitwise_not("reading_id"), speed)).alias("after"),
            F.max(struct("event_ts", "reading_id", speed)).alias("last"),
        )
        .withColumn(
            "before", lag("last").over(Window.partitionBy("location").orderBy("step"))
        )
    )
    prev_ts = col("before.event_ts")
    next_ts = col("after.event_ts")
    prev_speed = col("before.speed")
    next_speed = col("after.speed")
    can_interpolate = clock.is_within_seconds(prev_ts, next_ts, STALE_SECONDS)
    first_step = when(
        can_interpolate, clock.time_bucket(prev_ts, step_seconds) + 1
    ).otherwise(col("step"))
    is_exact_match = col("grid_ts") == next_ts
    elapsed = clock.seconds_between(prev_ts, "grid_ts")
    interpolated_speed = prev_speed + (
        next_speed - prev_speed
    ) * elapsed / clock.seconds_between(prev_ts, next_ts)
    return (
        bucket_bounds.withColumn("step", explode(sequence(first_step, "step")))
        .withColumn("grid_ts", clock.time_bucket_start("step", step_seconds))
        .filter(can_interpolate | is_exact_match)
        .select(
            "location",
            "grid_ts",
            when(is_exact_match, next_speed)
            .otherwise(interpolated_speed)
            .alias("speed"),
            (~is_exact_match).alias("interpolated"),
        )
    )


def compute_rolling_mean(
    readings: DataFrame, window_seconds: int = clock.HOUR
) -> DataFrame:
    """Compute each reading's trailing-window count and mean of the speeds at its location."""
    speeds = filter_dated(readings).select(
        "reading_id",
        "location",
        "event_ts",
        finite_or_null("current_speed").alias("value"),
    )
    return trailing_sums(speeds, window_seconds).select(
        "reading_id",
        "location",
        "event_ts",
        col("count").alias("n_window"),
        try_divide("sum", "count").alias("avg_speed"),
    )


def _speed_band(speed: Column) -> Column:
    return floor(log(speed) / math.log(_SPEED_BAND_FACTOR))


def _bucket_speed_changes(readings: DataFrame, within_seconds: int) -> DataFrame:
    """Assign each `slowdown` to its recovery speed's band and each increase to all it overlaps."""
    speed = col("speed")
    prev_speed = col("previous.speed")
    min_recovery_speed = _RECOVERY_RATIO * _SLOWDOWN_MIN_START_KMH
    is_slowdown = (prev_speed >= _SLOWDOWN_MIN_START_KMH) & (
        speed <= _SLOWDOWN_RATIO * prev_speed
    )
    is_slowdown &= clock.is_within_seconds(
        "previous.event_ts", "event_ts", within_seconds
    )
    is_increase = (speed > prev_speed) & (speed >= min_recovery_speed)
    bands = when(is_slowdown, array(_speed_band(_RECOVERY_RATIO * prev_speed))).when(
        is_increase,
        sequence(
            _speed_band(greatest(prev_speed, lit(min_recovery_speed))),
            _speed_band(speed),
        ),
    )
    slowdown = struct(
        "event_ts",
        "reading_id",
        speed.alias("current_speed"),
        col("previous.event_ts").alias("previous_ts"),
        prev_speed.alias("previous_speed"),
    )
    timeline = build_timeline(
        filter_finite_speed(readings),
        speed=col("current_speed"),
        reading_id=col("reading_id"),
    )
    changes = (
        steps(timeline, ["location"], "event_ts", is_slowdown | is_increase)
        .select(
            "*",
            when(is_slowdown, slowdown).alias("slowdown"),
            explode(bands).alias("band"),
        )
        .drop("previous", "reading_id")
    )
    return materialize(changes, "speed-changes") if is_sliced(changes) else changes


def sudden_slowdowns(
    readings: DataFrame, within_seconds: int = 30 * clock.MINUTE
) -> DataFrame:
    """Find readings where the speed drops by at least half, and when it recovers to 75%.

    Recovery can happen at any later time. To avoid joining slowdowns to all later readings,
    recovery speeds are bucketed into narrow bands. A location must recover before it can have
    another slowdown in the same band, so a speed increase only needs to be compared with the latest
    slowdown in each band it overlaps.
    """
    changes = _bucket_speed_changes(readings, within_seconds)
    latest_slowdown = RunningAggregate("max", "slowdown")
    matched = with_running_aggregates(
        changes, ["location", "band"], ["event_ts"], latest=latest_slowdown
    )
    is_recovered = col("speed") >= _RECOVERY_RATIO * col("latest.previous_speed")
    return (
        matched.filter(col("latest").isNotNull())
        .groupBy("location", "latest")
        .agg(F.min(when(is_recovered, col("event_ts"))).alias("recovered_at"))
        .select(
            "latest.reading_id",
            "location",
            "latest.event_ts",
            "latest.current_speed",
            "latest.previous_ts",
            "latest.previous_speed",
            "recovered_at",
        )
    )
