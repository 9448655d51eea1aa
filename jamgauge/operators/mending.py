"""Recover readings from messages that the analyzer rejected."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    is_valid_utf8,
    length,
    lit,
    map_entries,
    regexp_replace,
    substr,
    translate,
    try_element_at,
    when,
)

from jamgauge.functions import json_text
from jamgauge.functions.congestion import estimated_vehicles, speed_ratio
from jamgauge.functions.numbers import is_finite, round_exact
from jamgauge.operators.barrier import with_columns_barrier
from jamgauge.rules import RATIO_DECIMALS
from jamgauge.schemas import FIELD_TYPES

_WHITESPACE = " \t\r\n"
_INTEGER_PATTERN = r"-?(0|[1-9]\d*)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(\.\d+)?([eE][+-]?\d+)?"
# Prefixed to every string in a copy of the JSON text, to distinguish "5" from 5 after parsing.
_QUOTED_MARKER = "'"


def _unwrap_array(text: Column) -> Column:
    trimmed = btrim(text, lit(_WHITESPACE))
    contents = substr(trimmed, lit(2), length(trimmed) - 2)
    return when(trimmed.startswith("[") & trimmed.endswith("]"), contents).otherwise(
        text
    )


def _parse_members(text: Column) -> Column:
    """Parse a JSON object into string key-value pairs, preserving order and duplicate keys."""
    return map_entries(json_text.parse_object(text, None, allow_nan=True))


def _last_value(members: Column, key: str) -> Column:
    def matches_key(member: Column) -> Column:
        return (
            translate(member["key"], string.ascii_uppercase, string.ascii_lowercase)
            == key
        )

    return try_element_at(F.filter(members, matches_key), lit(-1))["value"]


def _parse_number(marked_value: Column, data_type: str) -> Column:
    is_quoted = marked_value.startswith(_QUOTED_MARKER)
    text = when(is_quoted, substr(marked_value, lit(2))).otherwise(marked_value)
    if data_type == "int":
        return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast(data_type))
    number = text.try_cast(data_type)
    strict_number = when(
        text.rlike(rf"\A{_NUMBER_PATTERN}\z") & is_finite(number), number
    )
    # Spark serializes an unquoted NaN or Infinity with quotes.
    return when(is_quoted, strict_number).otherwise(
        btrim(text, lit('"')).try_cast(data_type)
    )


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Add the eight reading fields, populated where lenient parsing of `value` recovers them.

    A single-object array is unwrapped, keys match ignoring ASCII case (the last match is used), and
    finite numbers may be quoted. A missing ratio or vehicle count is derived from the speeds, as in
    the producer. Truncated JSON isn't repaired and missing locations aren't inferred.
    """
    text = col("value").cast("string")
    df = with_columns_barrier(
        rejected, text=when(is_valid_utf8(text), _unwrap_array(text))
    )
    marked_text = regexp_replace("text", json_text.STRING, f'"{_QUOTED_MARKER}$1"')
    df = with_columns_barrier(
        df, plain=_parse_members(col("text")), marked=_parse_members(marked_text)
    )
    numeric_types = {
        name: data_type
        for name, data_type in FIELD_TYPES.items()
        if data_type != "string"
    }
    raw_values = {name: _last_value(col("plain"), name) for name in FIELD_TYPES}
    raw_values |= {
        name: _last_value(col("marked"), _QUOTED_MARKER + name)
        for name in numeric_types
    }
    df = with_columns_barrier(df, **raw_values)
    numeric_values = {
        name: _parse_number(col(name), data_type)
        for name, data_type in numeric_types.items()
    }
    df = with_columns_barrier(df, **numeric_values)

    speed = col("current_speed")
    freeflow = col("freeflow_speed")
    raw_ratio = col("share")
    has_finite_speeds = is_finite(speed) & is_finite(freeflow)
    reported_vehicles = when(col("vehicles") > 0, col("vehicles"))
    derived = {
        "ratio": coalesce("ratio", round_exact(raw_ratio, RATIO_DECIMALS)),
        "vehicles": coalesce(reported_vehicles, estimated_vehicles(raw_ratio)),
    }
    df = with_columns_barrier(
        df, share=when(has_finite_speeds, speed_ratio(speed, freeflow))
    )
    return df.withColumns(derived).select(*rejected.columns, *FIELD_TYPES)
