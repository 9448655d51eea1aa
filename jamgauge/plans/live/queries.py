"""Queries that stream the captured messages through a job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.sources.inputs import load, stream
from jamgauge.sources.scratch import scratch_folder
from jamgauge.streaming import alerts, delivery, latest, sessions, windows


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest values for each location in streaming state."""
    job = latest.LatestState(spark, scratch_folder(spark, "latest"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each distinct reading once."""
    job = latest.Deduplicator(spark, scratch_folder(spark, "distinct"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_window_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute levels and means per location and five-minute window from on-time readings."""
    job = windows.WindowLevels(spark, scratch_folder(spark, "window-levels"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_area_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of each map area over a 15-minute sliding window."""
    job = windows.AreaSpeeds(spark, scratch_folder(spark, "area-speeds"))
    return job.run(
        stream(spark, data_dir, "topic_messages"), load(spark, data_dir, "locations")
    )


def stream_worst_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by traffic load in each five-minute window."""
    job = windows.WorstLocations(spark, scratch_folder(spark, "worst-locations"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_neighbour_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect jams confirmed by two neighbouring locations in the same five-minute window."""
    job = windows.NeighbourJams(spark, scratch_folder(spark, "neighbour-jams"))
    return job.run(
        stream(spark, data_dir, "topic_messages"), load(spark, data_dir, "locations")
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and arrival on the topic, per minute."""
    job = delivery.DeliveryLag(spark, scratch_folder(spark, "delivery-lag"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, mistimed and rejected messages per minute, broken down by reason."""
    job = delivery.TopicHealth(spark, scratch_folder(spark, "topic-health"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_jam_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's HIGH readings, including sessions that are still open."""
    job = sessions.JamSessions(spark, scratch_folder(spark, "jam-sessions"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reporting gaps longer than five minutes, whether resolved or ongoing."""
    job = sessions.SilenceAlerts(spark, scratch_folder(spark, "silences"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each actual change in a location's congestion level."""
    job = alerts.LevelAlerts(spark, scratch_folder(spark, "level-alerts"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live readings with speeds well below the historical baseline."""
    job = alerts.BaselineAlerts(spark, scratch_folder(spark, "baseline-alerts"))
    return job.run(
        stream(spark, data_dir, "topic_messages"), load(spark, data_dir, "readings")
    )
