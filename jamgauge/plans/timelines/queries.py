"""Time series queries over each location's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.analytics import levels, speeds
from jamgauge.sources.inputs import load


def time_in_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at each level per location and day, regardless of polling rate."""
    return levels.time_in_level(load(spark, data_dir, "readings"))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level transition counts and probabilities for each location."""
    return levels.compute_level_transitions(load(spark, data_dir, "readings"))


def level_flicker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's level changes that are reverted by the next reading."""
    return levels.compute_level_flapping(load(spark, data_dir, "readings"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jam episode with its start, end and severity."""
    return levels.find_jam_episodes(load(spark, data_dir, "readings"))


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing one-hour mean speed at each reading."""
    return speeds.compute_rolling_mean(load(spark, data_dir, "readings"))


def sudden_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a location's speed halved and when it recovered."""
    return speeds.sudden_slowdowns(load(spark, data_dir, "readings"))


def resample_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's speed to 10-minute intervals, leaving outages unfilled."""
    return speeds.resampled(load(spark, data_dir, "readings"))
