"""Data quality checks for records lost or altered during topic and CSV ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, size, when

from jamgauge.functions import clock
from jamgauge.functions.congestion import congestion_level
from jamgauge.functions.numbers import finite_or_null
from jamgauge.operators import messages, responses
from jamgauge.operators.csv_records import CsvFiles
from jamgauge.operators.series import steps
from jamgauge.rules import LEVELS
from jamgauge.session import ROWS_PER_SLICE, get_tuning


def find_level_mismatches(flow_responses: DataFrame) -> DataFrame:
    """Find responses where ratio rounding gives the analyzer a lower level than the producer."""
    metrics = responses.derive_metrics(responses.parse(flow_responses))
    return (
        metrics.select(
            "response_id",
            "location",
            "timestamp",
            "current_speed",
            "freeflow_speed",
            "raw_ratio",
            "ratio",
            col("congestion_level").alias("producer_level"),
            congestion_level(col("current_speed"), col("ratio")).alias(
                "analyzer_level"
            ),
        )
        .filter(col("producer_level") != col("analyzer_level"))
        .distinct()
    )


def compute_sender_level_drift(raw_messages: DataFrame) -> DataFrame:
    """Compare sender-reported levels with the analyzer's levels per arrival hour.

    Both should use the same thresholds. For mismatches, the speed and ratio ranges show which
    sender threshold is wrong. Unknown or missing reported levels are grouped as 'other'.
    """
    sent_level = when(col("sent_level").isin(*LEVELS), col("sent_level")).otherwise(
        "other"
    )
    hour_start = clock.time_bucket_start(
        clock.time_bucket("arrived_at", clock.HOUR), clock.HOUR
    )
    level = col("congestion_level").alias("level")
    return (
        messages.parse_and_classify(raw_messages)
        .groupBy(hour_start.alias("hour_start"), sent_level.alias("sent_level"), level)
        .agg(
            count("*").alias("n_messages"),
            F.min(finite_or_null("current_speed")).alias("min_speed"),
            F.max(finite_or_null("current_speed")).alias("max_speed"),
            F.min(finite_or_null("ratio")).alias("min_ratio"),
            F.max(finite_or_null("ratio")).alias("max_ratio"),
        )
    )


def find_offset_gaps(raw_messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the captured messages of each topic partition."""
    offsets_per_slice = get_tuning(raw_messages.sparkSession, ROWS_PER_SLICE)
    offset = col("topic_offset")
    prev_offset = col("previous.topic_offset")
    offsets = (
        raw_messages.groupBy("topic_partition", "topic_offset")
        .agg(F.min("arrived_at").alias("earliest"), F.max("arrived_at").alias("latest"))
        .withColumn("slice", floor(offset / offsets_per_slice))
    )
    return steps(
        offsets, ["topic_partition"], "topic_offset", offset - prev_offset > 1
    ).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("n_missing"),
        col("previous.latest").alias("lost_after"),
        col("earliest").alias("resumed_at"),
    )


def audit_csv_files(csv_files: CsvFiles) -> DataFrame:
    """Report each file's status and, if it was read, its layout and total and kept record counts."""
    is_record = col("record_no") > 0
    metrics = {
        "has_header": bool_or("has_header"),
        "n_fields": F.max(size("columns")),
        "n_records": count_if(is_record),
        "n_kept": count_if(is_record & col("vehicles").isNotNull()),
    }
    was_read = col("status") == "read"
    by_file = csv_files.typed_lines().groupBy("file_name", "status")
    return by_file.agg(
        *[when(was_read, metric).alias(name) for name, metric in metrics.items()]
    )
