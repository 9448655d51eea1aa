"""Queries that run the build, repair and retention jobs for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.jobs import derived, history
from jamgauge.sources.inputs import load, stream
from jamgauge.sources.scratch import scratch_folder
from jamgauge.streaming.csv_intake import CsvArchive
from jamgauge.streaming.latest import StoredSnapshot


def compact_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CSV files into a typed table and return its daily summary."""
    job = CsvArchive(spark, scratch_folder(spark, "csv-archive"))
    return job.run(stream(spark, data_dir, "csv_files"))


def merge_csv_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV readings into the history and return it with each row's merge action."""
    table = history.KeyedHistory(spark, scratch_folder(spark, "keyed-history"))
    table.load(load(spark, data_dir, "readings"))
    table.merge(load(spark, data_dir, "csv_files"))
    return table.with_actions()


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the stored snapshot from the history, upsert the messages and return it."""
    job = StoredSnapshot(spark, scratch_folder(spark, "stored-snapshot"))
    return job.run(
        stream(spark, data_dir, "topic_messages"), load(spark, data_dir, "readings")
    )


def reclassify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored congestion levels with the current thresholds and return the change log."""
    return history.reclassify(
        load(spark, data_dir, "readings"), scratch_folder(spark, "restated")
    )


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old readings and return the retained ones (recent or needed by the snapshot)."""
    retained_df = history.expire(
        load(spark, data_dir, "readings"), scratch_folder(spark, "expiry")
    )
    return retained_df.select("reading_id", "location", "event_ts", "reason")


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history deduplicated to one reading per location and polling sweep."""
    readings = load(spark, data_dir, "readings")
    return history.deduplicate(readings, scratch_folder(spark, "cleaned"))


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history with misspelled names and invalid values corrected."""
    return history.repair(
        load(spark, data_dir, "readings"),
        load(spark, data_dir, "locations"),
        scratch_folder(spark, "repaired"),
    )


def freeflow_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each location's free-flow speeds with validity intervals (SCD Type 2)."""
    readings = load(spark, data_dir, "readings")
    return derived.write_freeflow_versions(readings, scratch_folder(spark, "freeflow"))
