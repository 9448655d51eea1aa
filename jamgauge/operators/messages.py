"""Encode, decode and classify topic messages. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from jamgauge import schemas
from jamgauge.functions import clock, json_text
from jamgauge.functions.congestion import congestion_level
from jamgauge.functions.numbers import finite_or_null
from jamgauge.operators.barrier import with_columns_barrier
from jamgauge.operators.readings import with_event_time
from jamgauge.rules import ON_TIME_SECONDS, THRESHOLDS, Thresholds

# The producer's congestion level isn't trusted, so it is kept separately as `sent_level`.
PARSED_FIELDS = tuple(name for name in schemas.FIELDS if name != "congestion_level")

# Spark parses these quoted tokens as numbers, unlike every other quoted value.
_QUOTED_NON_FINITE = (
    rf"({json_text.build_string_literal_pattern(schemas.DOUBLE_FIELDS)}\s*:\s*)"
    + json_text.build_string_literal_pattern(
        ["NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF"]
    )
)


def encode(readings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Serialize each reading to single-line JSON in `value`, omitting null and non-finite fields.

    `extra_cols` are included as additional keys.
    """
    fields = [
        finite_or_null(name).alias(name) if name in schemas.DOUBLE_FIELDS else name
        for name in schemas.FIELDS
    ]
    return readings.withColumn("value", to_json(struct(*fields, *extra_cols)))


def encode_lossless(readings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like `encode`, but preserve NaN and infinities as the unquoted tokens that `parse` accepts."""
    quoted_pattern = (
        rf'([{{,]"(?:{"|".join(schemas.DOUBLE_FIELDS)})":)"(NaN|-?Infinity)"'
    )
    text = to_json(struct(*schemas.FIELDS, *extra_cols))
    return readings.withColumn("value", regexp_replace(text, quoted_pattern, "$1$2"))


def _decode_value(value: Column) -> Column:
    text = value.cast("string")
    may_have_non_finite = (
        text.contains('NaN"') | text.contains('Infinity"') | text.contains('INF"')
    )
    may_have_non_finite |= text.contains("\\u00")
    return (
        when(~is_valid_utf8(text), None)
        .when(may_have_non_finite, regexp_replace(text, _QUOTED_NON_FINITE, "$1null"))
        .otherwise(text)
    )


def parse(messages: DataFrame) -> DataFrame:
    """Add the typed reading fields and `reason`, the first failed validation rule, if any.

    A missing or mistyped field becomes null without affecting the others. If `value` isn't a
    single complete JSON object in UTF-8, all fields are null.
    """
    document = json_text.parse_object(
        _decode_value(col("value")), schemas.MESSAGE, allow_nan=True
    )
    reason = (
        when(col("document").isNull(), "unreadable")
        .when(coalesce("document.location", lit("")) == "", "no_location")
        .when(col("document.vehicles").isNull(), "no_vehicles")
        .when(col("document.vehicles") <= 0, "vehicles_not_positive")
        .when(col("document.ratio").isNull(), "no_ratio")
    )
    return with_columns_barrier(messages, document=document).select(
        *messages.columns,
        *[f"document.{name}" for name in PARSED_FIELDS],
        col("document.congestion_level").alias("sent_level"),
        reason.alias("reason"),
    )


def valid(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that have a location, a positive vehicle count and a ratio."""
    return parsed.filter(col("reason").isNull()).drop("reason", "value")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages with their original payload and rejection reason."""
    invalid = parsed.filter(col("reason").isNotNull())
    return invalid.select("message_id", "arrived_at", "reason", "value")


def classify(readings: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Add congestion_level, based on the reading's speed and published ratio."""
    level = congestion_level(col("current_speed"), col("ratio"), thresholds)
    return readings.withColumn("congestion_level", level)


def parse_and_classify(
    messages: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Convert raw messages to valid, classified readings in one stage, without a shuffle."""
    return classify(valid(parse(messages)), thresholds)


def analyze(messages: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return the readings from `parse_and_classify` with their event time."""
    return with_event_time(parse_and_classify(messages, thresholds))


def timing_fault() -> Column:
    """Return 'undated', 'ahead' or 'late' for a reading that didn't arrive on time, else null."""
    event_ts = col("event_ts")
    arrived_at = col("arrived_at")
    return (
        when(event_ts.isNull(), "undated")
        .when(event_ts > arrived_at, "ahead")
        .when(arrived_at - event_ts > clock.interval(ON_TIME_SECONDS), "late")
    )


def on_time(readings: DataFrame) -> DataFrame:
    """Return the readings that arrived within the allowed lateness after their event time.

    Lateness is based on the broker timestamp, so it doesn't depend on batch boundaries.
    """
    return readings.filter(timing_fault().isNull())
