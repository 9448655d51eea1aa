"""Convert raw traffic API responses to readings. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, schema_of_variant, when

from jamgauge.functions import json_text
from jamgauge.functions.congestion import (
    congestion_level,
    estimated_vehicles,
    speed_ratio,
)
from jamgauge.functions.numbers import round_exact
from jamgauge.operators.barrier import with_columns_barrier
from jamgauge.rules import RATIO_DECIMALS, THRESHOLDS, Thresholds

# Confidence is read as a variant, the only type that distinguishes a null value from a missing key.
_BODY_SCHEMA = "flowSegmentData struct<currentSpeed double, freeFlowSpeed double, confidence variant>"
_DEFAULT_CONFIDENCE = 1.0


def _parse_confidence(confidence: Column) -> Column:
    is_number = ~schema_of_variant(confidence).isin("STRING", "BOOLEAN")
    return when(confidence.isNull(), _DEFAULT_CONFIDENCE).when(
        is_number, confidence.try_cast("double")
    )


def parse(responses: DataFrame) -> DataFrame:
    """Replace `body` with an `outcome` and, where that is 'ok', both speeds and the confidence."""
    segment = col("body.flowSegmentData")
    outcome = (
        when(col("http_status").isNull(), "no_response")
        .when(col("http_status") >= 400, "http_error")
        .when(col("body").isNull(), "bad_body")
        .when(
            segment["currentSpeed"].isNull() | segment["freeFlowSpeed"].isNull(),
            "no_speeds",
        )
        .otherwise("ok")
    )
    is_ok = col("outcome") == "ok"
    body = json_text.parse_object(col("body"), _BODY_SCHEMA, allow_nan=False)
    return (
        with_columns_barrier(responses, body=body)
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "current_speed": when(is_ok, segment["currentSpeed"]),
                "freeflow_speed": when(is_ok, segment["freeFlowSpeed"]),
                "confidence": when(is_ok, _parse_confidence(segment["confidence"])),
            }
        )
        .drop("body")
    )


def parse_distinct(responses: DataFrame) -> DataFrame:
    """Like `parse`, but deduplicate responses that were ingested more than once.

    Duplicates are removed after parsing, so the large response bodies are never shuffled.
    """
    return parse(responses).distinct()


def derive_metrics(parsed: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Keep the successful responses and add raw_ratio, ratio, vehicles and congestion_level.

    Level and vehicles come from the unrounded ratio; only the published ratio is rounded.
    """
    speed = col("current_speed")
    raw_ratio = col("raw_ratio")
    successful = parsed.filter(col("outcome") == "ok")
    successful = with_columns_barrier(
        successful, raw_ratio=speed_ratio(speed, col("freeflow_speed"))
    )
    return successful.withColumns(
        {
            "ratio": round_exact(raw_ratio, RATIO_DECIMALS),
            "vehicles": estimated_vehicles(raw_ratio),
            "congestion_level": congestion_level(speed, raw_ratio, thresholds),
        }
    )
