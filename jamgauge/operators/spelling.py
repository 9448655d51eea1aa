"""Fuzzy string matching by edit distance, using blocking keys to avoid a cross join.

Each known string is split into eight segments. Two edits affect at most two of them (the "open"
segments), so the other six appear unchanged in the misspelling and serve as a join key. Keys shared
by many known strings are refined with the deletion variants of the open segments, formed by
deleting up to two characters. Matching within a single edit works the same way.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from jamgauge.session import PARALLEL_TASKS, ROWS_PER_BUCKET, get_tuning
from jamgauge.sources.scratch import materialize

_NUM_SEGMENTS = 8


def _explode_choices(choices: Iterable[tuple[int, ...]]) -> Column:
    arrays = (f"array({', '.join(map(str, choice))})" for choice in choices)
    return expr(f"explode(array({', '.join(arrays)}))")


def _length_deltas(edits: int) -> list[tuple[int, ...]]:
    """Return all combinations of open-segment length changes possible within `edits` edits."""
    choices = itertools.product(range(-edits, edits + 1), repeat=edits)
    return [deltas for deltas in choices if sum(map(abs, deltas)) <= edits]


def _segment_keys(
    texts: DataFrame, edits: int, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """For each choice of open segments, return their `open` text and a hash `key` of the rest."""
    text = col("text")
    open_segments = col("opened")
    deltas = col("growth")

    def segment_offset(segment: Column) -> Column:
        return floor(segment * col("length") / _NUM_SEGMENTS).cast("int")

    boundaries, total_delta, is_valid = [lit(0)], lit(0), col("length") >= 0
    for i in range(edits):
        start = segment_offset(open_segments[i]) + total_delta
        total_delta += deltas[i]
        end = segment_offset(open_segments[i] + 1) + total_delta
        boundaries += [start, end]
        is_valid &= start <= end
    boundaries.append(length(text))
    substrings = [
        text.substr(start + 1, end - start)
        for start, end in itertools.pairwise(boundaries)
    ]
    # Each string explodes into hundreds of keys, so partitioning must not depend on input size.
    return (
        texts.repartition(get_tuning(texts.sparkSession, PARALLEL_TASKS))
        .withColumn("growth", _explode_choices(length_deltas))
        .withColumn("length", length(text) - total_delta)
        .withColumn(
            "opened",
            _explode_choices(itertools.combinations(range(_NUM_SEGMENTS), edits)),
        )
        .filter(is_valid)
        .select(
            "text",
            xxhash64("length", open_segments, *substrings[0::2]).alias("key"),
            concat(*substrings[1::2]).alias("open"),
        )
    )


def _refine_blocking_keys(
    keys_df: DataFrame, hot_keys: DataFrame, edits: int, text_alias: str
) -> DataFrame:
    open_text = col("open")
    delete_pos = col("gap")
    keys_df = keys_df.join(hot_keys, "key", "left").withColumns(
        {"open": when(col("count").isNotNull(), open_text).otherwise(""), "gap": lit(0)}
    )
    for _ in range(edits):
        # Deleting at the position just past the end is a no-op.
        keys_df = keys_df.withColumn(
            "gap", explode(sequence(delete_pos, length(open_text)))
        )
        keys_df = keys_df.withColumn(
            "open",
            concat(left(open_text, delete_pos), substr(open_text, delete_pos + 2)),
        )
    return keys_df.select(
        col("text").alias(text_alias), xxhash64("key", open_text).alias("key")
    )


def close_pairs(
    unknown_df: DataFrame, known_df: DataFrame, edits: int = 2
) -> DataFrame:
    """Return (unknown, known, distance) for all pairs within Levenshtein distance `edits`.

    Both inputs are expected to have a `text` column of distinct values.
    """
    index_df = _segment_keys(known_df, edits, [(0,) * edits])
    hot_keys = index_df.groupBy("key").count()
    hot_keys = hot_keys.filter(
        col("count") > get_tuning(known_df.sparkSession, ROWS_PER_BUCKET)
    )
    probe_df = _refine_blocking_keys(
        _segment_keys(unknown_df, edits, _length_deltas(edits)),
        hot_keys,
        edits,
        "unknown",
    )
    # Force a sort-merge join: the planner underestimates the exploded keys and might broadcast.
    return (
        probe_df.join(
            _refine_blocking_keys(index_df, hot_keys, edits, "known").hint("merge"),
            "key",
        )
        .select("unknown", "known")
        .distinct()
        .withColumn("distance", levenshtein("unknown", "known", edits))
        .filter(col("distance") >= 0)
    )


def closest_pairs(unknown_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Like `close_pairs`, but try two edits only for strings with no match within one.

    A numbered name has thousands of matches within two edits, but only dozens within one.
    """
    matched_df = materialize(close_pairs(unknown_df, known_df, edits=1), "near-names")
    unmatched_df = unknown_df.join(
        matched_df.withColumnRenamed("unknown", "text"), "text", "anti"
    )
    return matched_df.union(close_pairs(unmatched_df, known_df, edits=2))
