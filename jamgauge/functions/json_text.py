"""Strict JSON object parsing. Valid documents are parsed in a single pass."""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

# Matches a JSON string literal and captures its content.
STRING = r'"((?:[^"\\]++|\\.)*+)"'

_RANDOM_TOKEN = secrets.token_hex(8)


def build_string_literal_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of the words as a JSON string, allowing Unicode escapes."""

    def build_char_pattern(character: str) -> str:
        return rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))"

    return (
        '"(?:'
        + "|".join("".join(map(build_char_pattern, word)) for word in words)
        + ')"'
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Detect unquoted +INF, -INF and +Infinity tokens, which Spark also accepts as numbers."""
    has_candidate = text.contains("INF") | text.contains("+Infinity")
    return has_candidate & regexp_replace(text, STRING, "").rlike(r"INF|\+Infinity")


def parse_object(text: Column, fields: str | None, allow_nan: bool) -> Column:
    """Parse text into a struct of `fields`, or return null unless it is exactly one JSON object.

    Fields with a type mismatch become null. Without `fields`, the result is a map of all keys to
    their values as strings. With `allow_nan`, NaN, Infinity and -Infinity are accepted as numbers.

    `from_json` ignores trailing content, so the text is parsed as the first element of an array
    whose second element must be a sentinel with a random key that the input cannot forge. Spark
    also treats a syntax error within a field as a type mismatch, so the few records flagged as
    corrupt are parsed again to check only their syntax.
    """
    objects_key, sentinel_key = (
        f"{name}_{_RANDOM_TOKEN}" for name in ("objects", "intact")
    )
    element_type = (
        f"struct<{fields}, {sentinel_key} string>" if fields else "map<string, string>"
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
        "columnNameOfCorruptRecord": "faulty",
    }

    def parse_with_envelope(raw_json: Column) -> Column:
        payload = (
            when(~_has_nonstandard_infinity(raw_json), raw_json)
            if allow_nan
            else raw_json
        )
        prefix = f'{{"{objects_key}":['
        suffix = f',{{"{sentinel_key}":""}}],"{sentinel_key}":""}}'
        envelope = concat(lit(prefix), payload, lit(suffix))
        return from_json(
            envelope, f"{objects_key} array<{element_type}>, faulty string", options
        )

    def extract_valid_object(parsed: Column) -> Column:
        objects = parsed[objects_key]
        corrupt_record = parsed["faulty"]
        has_valid_syntax = (
            corrupt_record.isNull()
            | from_json(corrupt_record, f"{sentinel_key} string", options)[
                sentinel_key
            ].isNotNull()
        )
        is_single_object = (size(objects) == 2) & get(objects, 1)[
            sentinel_key
        ].isNotNull()
        return when(is_single_object & has_valid_syntax, get(objects, 0))

    # Transforming a single-element array lets each step reuse its input without re-evaluating it.
    return transform(transform(array(text), parse_with_envelope), extract_valid_object)[
        0
    ]
