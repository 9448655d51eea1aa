"""Queries that report data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.analytics import cleaning, feeds, incident_log, polling, quality
from jamgauge.sources.inputs import load


def level_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that the producer and analyzer classify at different congestion levels."""
    return feeds.find_level_mismatches(load(spark, data_dir, "flow_responses"))


def sweep_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes and duration of each polling sweep."""
    return polling.compute_sweep_health(load(spark, data_dir, "flow_responses"))


def location_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's poll outcomes and how long its polls have been failing."""
    return polling.compute_location_health(load(spark, data_dir, "flow_responses"))


def polling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute polling rates that reallocate the request budget to locations with volatile traffic."""
    return polling.build_polling_plan(load(spark, data_dir, "readings"))


def sender_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sender-reported levels with the analyzer's to detect outdated thresholds."""
    return feeds.compute_sender_level_drift(load(spark, data_dir, "topic_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic offset ranges that are missing from the captured messages."""
    return feeds.find_offset_gaps(load(spark, data_dir, "topic_messages"))


def history_column_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid values in the history, per day and column."""
    return quality.compute_column_health(load(spark, data_dir, "readings"))


def derived_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings whose ratio or vehicle count is inconsistent with their speeds."""
    return quality.find_derived_field_mismatches(load(spark, data_dir, "readings"))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which locations are live, stale or have never reported, and which are unmapped."""
    locations = load(spark, data_dir, "locations")
    return quality.compute_location_coverage(
        load(spark, data_dir, "readings"), locations
    )


def match_unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown name to the most likely mapped location."""
    locations = load(spark, data_dir, "locations")
    return cleaning.suggest_location_names(load(spark, data_dir, "readings"), locations)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages longer than an hour at each location."""
    return quality.reporting_gaps(load(spark, data_dir, "readings"))


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-hour periods in which a location's speed stayed constant."""
    return quality.frozen_feeds(load(spark, data_dir, "readings"))


def incident_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon each logged accident or closure showed as HIGH at its location."""
    incidents = load(spark, data_dir, "incidents")
    return incident_log.compute_detection_latency(
        incidents, load(spark, data_dir, "readings")
    )
