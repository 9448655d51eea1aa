"""Data quality checks on the stored history: invalid values, mismatches, gaps and frozen feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    trim,
    when,
)

from jamgauge.functions import clock
from jamgauge.functions.congestion import estimated_vehicles, speed_ratio
from jamgauge.functions.numbers import is_finite, round_exact, nan_to_null
from jamgauge.operators.readings import (
    filter_dated,
    filter_finite_speed,
    filter_named,
    build_timeline,
)
from jamgauge.operators.series import runs
from jamgauge.rules import (
    MIN_VEHICLES,
    LEVELS,
    MAX_VEHICLES,
    PLAUSIBLE_KMH,
    RATIO_DECIMALS,
    STALE_SECONDS,
)


def _column_checks() -> dict[str, tuple[Column, Column]]:
    """Map each column name to its value (null if empty or NaN) and its validity predicate."""
    location = col("location")
    level = col("congestion_level")
    vehicles = col("vehicles")
    freeflow = col("freeflow_speed")
    float_checks = {
        "current_speed": col("current_speed").between(*PLAUSIBLE_KMH),
        "freeflow_speed": freeflow.between(*PLAUSIBLE_KMH) & (freeflow > 0),
        "ratio": col("ratio").between(0, 1),
        "confidence": col("confidence").between(0, 1),
    }
    return {
        "location": (when(location != "", location), location == trim(location)),
        "vehicles": (vehicles, vehicles.between(MIN_VEHICLES, MAX_VEHICLES)),
        "congestion_level": (level, level.isin(*LEVELS)),
        **{
            name: (nan_to_null(name), is_valid)
            for name, is_valid in float_checks.items()
        },
    }


def compute_column_health(readings: DataFrame) -> DataFrame:
    """Count missing and invalid values per day and column in a single pass.

    Readings without a timestamp are counted under a null day.
    """
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_readings"),
            count_if(value.isNull()).alias("n_missing"),
            count_if(value.isNotNull() & ~is_valid).alias("n_invalid"),
        )
        for name, (value, is_valid) in _column_checks().items()
    ]
    n_faulty = col("n_missing") + col("n_invalid")
    return (
        readings.groupBy(clock.to_date("event_ts").alias("day"))
        .agg(array(*counts).alias("columns"))
        .select("day", inline("columns"))
        .withColumn("faulty_share", n_faulty / col("n_readings"))
    )


def find_derived_field_mismatches(readings: DataFrame) -> DataFrame:
    """Find readings whose ratio or vehicle count differs from that recomputed from their speeds."""
    vehicles_mismatch = ~col("vehicles").eqNullSafe(col("expected_vehicles"))
    ratio_mismatch = ~col("ratio").eqNullSafe(col("expected_ratio"))
    mismatch_type = (
        when(~ratio_mismatch, "vehicles")
        .when(~vehicles_mismatch, "ratio")
        .otherwise("both")
    )
    return (
        readings.filter(is_finite("current_speed") & is_finite("freeflow_speed"))
        .withColumn(
            "raw_ratio", speed_ratio(col("current_speed"), col("freeflow_speed"))
        )
        .select(
            "reading_id",
            "location",
            "vehicles",
            estimated_vehicles(col("raw_ratio")).alias("expected_vehicles"),
            "ratio",
            round_exact(col("raw_ratio"), RATIO_DECIMALS).alias("expected_ratio"),
        )
        .filter(vehicles_mismatch | ratio_mismatch)
        .withColumn("fault", mismatch_type)
    )


def compute_location_coverage(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Classify every location in either input as 'live', 'stale' or 'never' (no readings)."""
    location_stats = (
        filter_named(readings)
        .groupBy("location")
        .agg(
            count("*").alias("n_readings"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    max_event_ts = readings.agg(F.max("event_ts")).scalar()
    status = (
        when(col("n_readings").isNull(), "never")
        .when(max_event_ts - col("last_ts") <= clock.interval(STALE_SECONDS), "live")
        .otherwise("stale")
    )
    geocoded = locations.select("location", lit(True).alias("mapped"))
    return location_stats.join(geocoded, "location", "full").select(
        "location",
        col("mapped").isNotNull().alias("mapped"),
        coalesce("n_readings", lit(0)).alias("n_readings"),
        "first_ts",
        "last_ts",
        status.alias("status"),
    )


def reporting_gaps(
    readings: DataFrame, threshold_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive readings of a location.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are compared. This leaves one row per location and bucket at any reporting frequency.
    """
    bucket_bounds = (
        filter_dated(readings)
        .groupBy("location", clock.time_bucket("event_ts", threshold_seconds))
        .agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last_ts"))
    )
    gap_start = lag("last_ts").over(Window.partitionBy("location").orderBy("gap_end"))
    return (
        bucket_bounds.select("location", gap_start.alias("gap_start"), "gap_end")
        .filter(col("gap_end") - col("gap_start") > clock.interval(threshold_seconds))
        .withColumn("gap_seconds", clock.seconds_between("gap_start", "gap_end"))
    )


def frozen_feeds(
    readings: DataFrame, min_readings: int = 8, min_seconds: int = 3 * clock.HOUR
) -> DataFrame:
    """Find long runs of identical speeds, which suggest the service is returning stale data."""
    speeds = build_timeline(
        filter_finite_speed(readings), current_speed=col("current_speed")
    )
    has_min_readings = col("n_readings") >= min_readings
    has_min_duration = col("last_ts") - col("start_ts") >= clock.interval(min_seconds)
    return runs(
        speeds, "current_speed", where=has_min_readings & has_min_duration
    ).select(
        "location",
        "start_ts",
        col("last_ts").alias("end_ts"),
        "n_readings",
        "current_speed",
    )
