"""Data cleaning for stored readings: duplicates, misspelled names and inconsistent measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from jamgauge.functions.congestion import (
    congestion_level,
    estimated_vehicles,
    speed_ratio,
)
from jamgauge.functions.numbers import finite_or_null, round_exact
from jamgauge.operators import spelling
from jamgauge.operators.readings import filter_named
from jamgauge.operators.skew import salted_join
from jamgauge.rules import PLAUSIBLE_KMH, RATIO_DECIMALS
from jamgauge.schemas import MEASURES
from jamgauge.sources.scratch import materialize


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the last-loaded reading per location and timestamp, adding n_copies and a conflict flag.

    Readings without a location or timestamp can't be identified as duplicates and are all kept.
    """
    has_key = (col("location") != "") & col("event_ts").isNotNull()
    fallback_key = when(has_key, None).otherwise(col("reading_id")).alias("on_its_own")
    measures = struct(*MEASURES)
    return (
        readings.groupBy("location", "event_ts", fallback_key)
        .agg(
            F.max("reading_id").alias("reading_id"),
            max_by(measures, "reading_id").alias("kept"),
            count("*").alias("n_copies"),
            (F.min(measures) != F.max(measures)).alias("conflicting"),
        )
        .select(
            "reading_id", "location", "kept.*", "event_ts", "n_copies", "conflicting"
        )
    )


def _count_readings_by_location(readings: DataFrame) -> DataFrame:
    return readings.groupBy("location").agg(count("*").alias("n_readings"))


def suggest_location_names(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Suggest the closest name in `locations`, within edit distance 2, for each unmatched name.

    Matching ignores case and leading or trailing spaces. Ties are broken by name, ascending.
    """
    return _find_closest_names(_count_readings_by_location(readings), locations)


def _find_closest_names(location_counts: DataFrame, locations: DataFrame) -> DataFrame:
    normalized_name = lower(trim("location")).alias("text")
    unmatched = materialize(
        filter_named(location_counts).join(locations, "location", "anti"), "unmapped"
    )
    unmatched = unmatched.select("*", normalized_name)
    known_names = locations.groupBy(normalized_name).agg(
        F.min("location").alias("suggestion")
    )
    best_matches = (
        spelling.closest_pairs(
            unmatched.select("text").distinct(), known_names.select("text")
        )
        .join(known_names.withColumnRenamed("text", "known"), "known")
        .groupBy(col("unknown").alias("text"))
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return unmatched.join(best_matches, "text", "left").select(
        "location", "n_readings", "best.suggestion", "best.distance"
    )


def repaired(
    readings: DataFrame, locations: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Correct invalid values in each reading and list the changed columns in `repairs`.

    Unmatched names are replaced by the closest known name within `max_edits`, ignoring case and
    surrounding spaces. Implausible speeds are set to null. Ratio and vehicles are recomputed when
    both speeds are valid, and the level whenever there is a ratio. The operation is idempotent.
    """
    location_counts = materialize(_count_readings_by_location(readings), "names")
    matches = _find_closest_names(location_counts, locations).filter(
        col("distance") <= max_edits
    )
    # Include unchanged names so the salted join can identify all hot keys.
    name_mapping = location_counts.join(
        matches.select("location", "suggestion"), "location", "left"
    )
    name_mapping = materialize(name_mapping, "renames")

    speed = col("current_speed")
    freeflow = col("freeflow_speed")
    speed = when(speed.between(*PLAUSIBLE_KMH), speed)
    freeflow = when(freeflow.between(*PLAUSIBLE_KMH) & (freeflow > 0), freeflow)
    has_both_speeds = speed.isNotNull() & freeflow.isNotNull()
    raw_ratio = col("raw_ratio")
    ratio = col("new_ratio")
    level = when(ratio.isNotNull(), congestion_level(speed, ratio))
    corrections = {
        "location": coalesce("suggestion", "location"),
        "vehicles": coalesce(estimated_vehicles(raw_ratio), "vehicles"),
        "congestion_level": coalesce(level, "congestion_level"),
        "current_speed": speed,
        "freeflow_speed": freeflow,
        "ratio": ratio,
    }
    changed = [
        when(~value.eqNullSafe(col(name)), name) for name, value in corrections.items()
    ]
    published_ratio = coalesce(
        round_exact(raw_ratio, RATIO_DECIMALS), finite_or_null("ratio")
    )
    return (
        salted_join(
            readings, name_mapping, ["location"], spread_by="reading_id", how="left"
        )
        .withColumn("raw_ratio", when(has_both_speeds, speed_ratio(speed, freeflow)))
        .withColumn("new_ratio", published_ratio)
        .withColumns({**corrections, "repairs": concat_ws(",", *changed)})
        .select("reading_id", "location", *MEASURES, "event_ts", "repairs")
    )
