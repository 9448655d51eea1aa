"""Queries that aggregate the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.analytics import delay, distributions, reports
from jamgauge.jobs import derived
from jamgauge.sources.inputs import load
from jamgauge.sources.scratch import scratch_folder


def hourly_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly rollup per location."""
    return derived.write_hourly_rollup(
        load(spark, data_dir, "readings"), scratch_folder(spark, "hourly")
    )


def daily_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report congestion levels per location and day, with subtotals and a grand total."""
    return reports.compute_daily_levels(load(spark, data_dir, "readings"))


def typical_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's typical hourly speeds for weekdays and weekends."""
    return distributions.compute_day_profiles(load(spark, data_dir, "readings"))


def worst_locations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested locations per day."""
    return reports.rank_worst_daily_locations(load(spark, data_dir, "readings"))


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that are congested at the same hour on most weekdays."""
    return reports.find_recurring_bottlenecks(load(spark, data_dir, "readings"))


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's typical and worst-case travel time relative to free flow."""
    return distributions.compute_travel_time_reliability(
        load(spark, data_dir, "readings")
    )


def vehicle_hours_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle-hours lost to congestion per location and day."""
    return delay.lost_hours(load(spark, data_dir, "readings"))


def network_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide excess travel time per hour, alongside that hour's baseline."""
    return delay.compute_congestion_index(load(spark, data_dir, "readings"))


def road_works_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of reduced free-flow speed and measure the slowdown during each."""
    return delay.detect_road_works(load(spark, data_dir, "readings"))


def congestion_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often speed, ratio or both triggered each location's congestion levels."""
    return reports.count_congestion_causes(load(spark, data_dir, "readings"))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and locations that would be HIGH under alternative thresholds."""
    return reports.threshold_sensitivity(load(spark, data_dir, "readings"))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the AM and PM peak 60-minute windows per location and day."""
    return reports.peak_hours(load(spark, data_dir, "readings"))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose speed is an outlier for their location and time of week."""
    return distributions.detect_speed_anomalies(load(spark, data_dir, "readings"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per location and for the whole network."""
    return distributions.estimate_speed_percentiles(load(spark, data_dir, "readings"))


def approx_congested_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting and congested locations per hour and per day."""
    readings = load(spark, data_dir, "readings")
    return derived.count_distinct_locations(
        readings, scratch_folder(spark, "place-sketches")
    )
