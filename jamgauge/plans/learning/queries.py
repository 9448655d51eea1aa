"""Queries that fit a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.models import calibration, day_types, imputation, incidents, jam_duration
from jamgauge.models.next_hour import OnsetRisk, SpeedForecast
from jamgauge.sources.inputs import load
from jamgauge.sources.scratch import scratch_folder


def forecast_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hour-ahead speeds for the latest day with a model trained on earlier days."""
    model = SpeedForecast(spark, scratch_folder(spark, "speed-forecast"))
    return model.fit_and_test(load(spark, data_dir, "readings"))


def predict_congestion_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted jam probability and actual outcome per hour of the latest day.

    Only hours that follow an uncongested hour are scored.
    """
    model = OnsetRisk(spark, scratch_folder(spark, "onset-risk"))
    return model.fit_and_test(load(spark, data_dir, "readings"))


def predict_jam_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual minutes to clear for each jam on the latest day."""
    readings = load(spark, data_dir, "readings")
    return jam_duration.fit_and_test(readings, scratch_folder(spark, "jam-duration"))


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into five clusters by their weekday traffic profile."""
    readings = load(spark, data_dir, "readings")
    return day_types.cluster_places(readings, scratch_folder(spark, "day-types"))


def impute_hourly_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a speed for every location and hour, alongside the observed speed if available."""
    return imputation.impute(
        load(spark, data_dir, "readings"), scratch_folder(spark, "imputation")
    )


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location's anomalous periods as accident, closure, rush hour or feed fault."""
    return incidents.detect(
        load(spark, data_dir, "readings"),
        load(spark, data_dir, "locations"),
        load(spark, data_dir, "incidents"),
        scratch_folder(spark, "incidents"),
    )


def calibrate_location_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit speed and ratio thresholds per location and report their effect on its HIGH rate."""
    return calibration.calibrate(load(spark, data_dir, "readings"))
