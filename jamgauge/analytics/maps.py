"""Map datasets: playback frames, tiles, a heatmap and nearest uncongested locations.

Readings are aggregated per location before joining `locations` to avoid skew from hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from jamgauge.functions import clock, geo
from jamgauge.functions.congestion import is_high, level_counts
from jamgauge.functions.numbers import nan_to_null
from jamgauge.operators import snapshot
from jamgauge.operators.proximity import POINT, pairs_within
from jamgauge.operators.ranking import top_per_group
from jamgauge.rules import LEVELS, LOW, STALE_SECONDS
from jamgauge.sources.scratch import materialize

_MAX_MERCATOR_LATITUDE = 85


def get_geocoded_snapshot(
    readings: DataFrame, locations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner-join the selected snapshot columns with `locations` to add lat and lon."""
    return snapshot.of_history(readings, columns).join(locations, "location")


def build_playback_frames(
    readings: DataFrame, locations: DataFrame, frame_seconds: int = 15 * clock.MINUTE
) -> DataFrame:
    """Forward-fill each location's latest reading across frames until it becomes stale."""
    reading = struct(
        "event_ts",
        "reading_id",
        "congestion_level",
        "vehicles",
        nan_to_null("current_speed").alias("current_speed"),
    )
    # Reduce to at most one row per location and frame, regardless of reporting frequency.
    latest = (
        readings.filter(
            col("event_ts").isNotNull() & col("congestion_level").isin(*LEVELS)
        )
        .groupBy(
            "location", clock.ceil_time_bucket("event_ts", frame_seconds).alias("frame")
        )
        .agg(F.max(reading).alias("reading"))
    )
    next_update_frame = lead("frame").over(
        Window.partitionBy("location").orderBy("frame")
    )
    stale_at = col("reading.event_ts") + clock.interval(STALE_SECONDS)
    return (
        latest.withColumn(
            "until",
            least(next_update_frame, clock.ceil_time_bucket(stale_at, frame_seconds)),
        )
        .filter(col("frame") < col("until"))
        .join(locations, "location")
        .withColumn("frame", explode(sequence("frame", col("until") - 1)))
        .select(
            clock.time_bucket_start("frame", frame_seconds).alias("frame_ts"),
            "location",
            "lat",
            "lon",
            "reading.reading_id",
            "reading.event_ts",
            "reading.congestion_level",
            "reading.vehicles",
            "reading.current_speed",
        )
    )


def build_map_tiles(
    readings: DataFrame, locations: DataFrame, min_zoom: int = 5, max_zoom: int = 14
) -> DataFrame:
    """Aggregate the snapshot into web map tiles, rolling up lower zoom levels from `max_zoom`."""
    max_zoom_tiles = (
        get_geocoded_snapshot(
            readings, locations, ["congestion_level", "current_speed"]
        )
        .filter(F.abs("lat") <= _MAX_MERCATOR_LATITUDE)
        .groupBy(*geo.web_tile(max_zoom))
        .agg(
            count("*").alias("n_locations"),
            *level_counts(),
            count("current_speed").alias("n_speeds"),
            *[F.sum(name).alias(name) for name in ("current_speed", "lat", "lon")],
        )
    )
    parent_coords = [
        call_function("shiftright", col(axis), max_zoom - col("zoom")).alias(axis)
        for axis in ("tile_x", "tile_y")
    ]
    return (
        max_zoom_tiles.withColumn(
            "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
        )
        .groupBy("zoom", *parent_coords)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_locations", "n_high", "n_medium", "n_low")
            ],
            try_divide(F.sum("current_speed"), F.sum("n_speeds")).alias("avg_speed"),
            (F.sum("lat") / F.sum("n_locations")).alias("centre_lat"),
            (F.sum("lon") / F.sum("n_locations")).alias("centre_lon"),
        )
    )


def build_heatmap(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the mean HIGH share across locations and the worst location per grid cell and hour."""
    high_shares = (
        readings.filter(
            col("event_ts").isNotNull() & col("congestion_level").isin(*LEVELS)
        )
        .groupBy("location", clock.time_bucket("event_ts", clock.HOUR).alias("hour"))
        .agg(count("*").alias("n_readings"), avg(is_high().cast("int")).alias("share"))
    )
    severity_sort_key = when(col("share") > 0, struct(-col("share"), "location"))
    return (
        high_shares.join(locations, "location")
        .groupBy(
            *geo.area_cell(),
            clock.time_bucket_start("hour", clock.HOUR).alias("hour_start"),
        )
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_locations"),
            avg("share").alias("high_share"),
            F.min(severity_sort_key)["location"].alias("worst_location"),
        )
    )


def find_nearest_clear_locations(
    readings: DataFrame, locations: DataFrame, k: int = 3, radius_m: float = 5000
) -> DataFrame:
    """Find the `k` nearest LOW locations per HIGH location, or one rank-0 row if none is in range.

    The search runs once per distinct point; only the first `k` LOW locations per point can qualify.
    """
    geocoded = materialize(
        get_geocoded_snapshot(
            readings, locations, ["congestion_level", "current_speed"]
        ),
        "places",
    )
    congested = geocoded.filter(is_high())
    clear = geocoded.filter(col("congestion_level") == LOW)
    top_clear = top_per_group(clear, POINT, ["location"], k)
    candidates = pairs_within(
        congested.select(*POINT).distinct(), top_clear, radius_m
    ).select(
        "a.lat",
        "a.lon",
        col("b.location").alias("clear_location"),
        col("b.current_speed").alias("clear_speed"),
        "distance_m",
    )
    nearest = top_per_group(candidates, POINT, ["distance_m", "clear_location"], k)
    return congested.join(materialize(nearest, "nearest"), POINT, "left").select(
        "location",
        coalesce("rank", lit(0)).alias("rank"),
        "clear_location",
        "clear_speed",
        "distance_m",
    )
