"""Queries on raw responses, messages and CSV files."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jamgauge.jobs import derived
from jamgauge.operators import messages, responses
from jamgauge.rules import THRESHOLDS, Thresholds
from jamgauge.schemas import FIELDS
from jamgauge.session import run_concurrently
from jamgauge.sources import csv_folder
from jamgauge.sources.inputs import load, stream
from jamgauge.sources.scratch import scratch_folder
from jamgauge.sources.topic import FolderTopic
from jamgauge.streaming.base import await_all
from jamgauge.streaming.chains import responses_to_alerts, responses_to_map
from jamgauge.streaming.ingest import Analyzer, Producer, Quarantine
from jamgauge.streaming.replay import QuarantineReplay

# The default thresholds, plus a more lenient set for comparison.
_THRESHOLD_PRESETS = {
    "standard": THRESHOLDS,
    "custom": Thresholds(
        high_speed=10, high_ratio=0.5, medium_speed=16, medium_ratio=0.7
    ),
}


def parse_flow_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeds and confidence of each response, or its rejection reason."""
    return responses.parse_distinct(load(spark, data_dir, "flow_responses")).drop(
        "fetched_at", "http_status"
    )


def derive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a reading from each valid response by applying the producer's logic in batch."""
    parsed_df = responses.parse_distinct(load(spark, data_dir, "flow_responses"))
    return responses.derive_metrics(parsed_df).select("response_id", *FIELDS)


def publish_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the responses and return the published messages."""
    scratch_dir = scratch_folder(spark, "producer")
    producer = Producer(spark, scratch_dir, FolderTopic(f"{scratch_dir}/messages"))
    return producer.run(stream(spark, data_dir, "flow_responses"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored history to a topic and return each reading's JSON message."""
    topic = FolderTopic(scratch_folder(spark, "replay"))
    return derived.replay(load(spark, data_dir, "readings"), topic)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed fields, with nulls for malformed fields or messages."""
    parsed_df = messages.parse(load(spark, data_dir, "topic_messages"))
    return parsed_df.select("message_id", *messages.PARSED_FIELDS)


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed messages that pass the analyzer's validation, before classification."""
    parsed_df = messages.parse(load(spark, data_dir, "topic_messages"))
    return messages.valid(parsed_df).select("message_id", *messages.PARSED_FIELDS)


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the analyzer's rules in batch and return valid messages with level and event time."""
    readings = messages.analyze(load(spark, data_dir, "topic_messages"))
    return readings.select("message_id", *FIELDS, "event_ts")


def analyze_messages_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer over the messages and return its CSV output rows."""
    scratch_dir = scratch_folder(spark, "analyzer")
    return Analyzer(spark, scratch_dir, f"{scratch_dir}/csv").run(
        stream(spark, data_dir, "topic_messages")
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payload and rejection reason of each message that the analyzer drops."""
    job = Quarantine(spark, scratch_folder(spark, "quarantine"))
    return job.run(stream(spark, data_dir, "topic_messages"))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay the quarantined messages, and return the outcome of each."""
    scratch_dir = scratch_folder(spark, "replay")
    job = QuarantineReplay(spark, scratch_dir, FolderTopic(f"{scratch_dir}/messages"))
    return job.run(quarantine_messages(spark, data_dir))


def flow_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw responses through the topic and CSV stages and return the resulting map."""
    return responses_to_map(
        stream(spark, data_dir, "flow_responses"),
        load(spark, data_dir, "locations"),
        scratch_folder(spark, "flow-to-map"),
    )


def flow_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end pipeline's level alerts for the standard and custom thresholds."""

    def run_preset(preset: str) -> DataFrame:
        alerts = responses_to_alerts(
            stream(spark, data_dir, "flow_responses"),
            load(spark, data_dir, "locations"),
            f"{scratch_dir}/{preset}",
            _THRESHOLD_PRESETS[preset],
        )
        return alerts.select(lit(preset).alias("setting"), "*")

    scratch_dir = scratch_folder(spark, "flow-to-alerts")
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(run_preset, name) for name in _THRESHOLD_PRESETS]
        ),
    )
