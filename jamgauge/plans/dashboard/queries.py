"""Queries for the dashboard's table, KPIs, map and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.analytics.figure_history import compute_kpi_history
from jamgauge.operators import snapshot
from jamgauge.sources.inputs import load, stream
from jamgauge.sources.scratch import materialize, scratch_folder
from jamgauge.streaming.csv_intake import LiveDashboard


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot: the latest known value of each column per location."""
    return snapshot.of_history(load(spark, data_dir, "readings"))


def snapshot_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source reading and staleness of each snapshot value."""
    return snapshot.provenance(load(spark, data_dir, "readings"))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key figures at every refresh in the history that had something new."""
    return compute_kpi_history(load(spark, data_dir, "readings"))


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard from the CSV file stream and return the final trend."""
    job = LiveDashboard(spark, scratch_folder(spark, "live-dashboard"))
    return job.run(stream(spark, data_dir, "csv_files"))
