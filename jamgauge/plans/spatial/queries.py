"""Spatial queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge.analytics import maps, network, spillover
from jamgauge.operators import proximity
from jamgauge.sources.inputs import load


def map_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map playback frames with each location's state at 15-minute intervals."""
    locations = load(spark, data_dir, "locations")
    return maps.build_playback_frames(load(spark, data_dir, "readings"), locations)


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot into web map tiles at zoom levels 5 to 14."""
    locations = load(spark, data_dir, "locations")
    return maps.build_map_tiles(load(spark, data_dir, "readings"), locations)


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly congestion per grid cell, weighting all locations equally."""
    locations = load(spark, data_dir, "locations")
    return maps.build_heatmap(load(spark, data_dir, "readings"), locations)


def neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of locations whose HIGH-level map dots would touch."""
    return proximity.neighbour_pairs(load(spark, data_dir, "locations"))


def nearest_clear_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest free-flowing locations for each congested location."""
    locations = load(spark, data_dir, "locations")
    return maps.find_nearest_clear_locations(
        load(spark, data_dir, "readings"), locations
    )


def congestion_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a jam at one location is followed by a jam at a neighbour."""
    locations = load(spark, data_dir, "locations")
    return spillover.compute_onset_propagation(
        load(spark, data_dir, "readings"), locations
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of congestion between neighbouring locations."""
    locations = load(spark, data_dir, "locations")
    return spillover.compute_neighbour_correlations(
        load(spark, data_dir, "readings"), locations
    )


def congestion_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by how much congestion originates from them."""
    locations = load(spark, data_dir, "locations")
    return spillover.rank_congestion_sources(
        congestion_spillover(spark, data_dir), locations
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the currently congested locations into connected components."""
    locations = load(spark, data_dir, "locations")
    return network.find_congested_areas(load(spark, data_dir, "readings"), locations)


def jam_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track jams across neighbouring locations and consecutive 30-minute windows."""
    locations = load(spark, data_dir, "locations")
    return network.detect_jam_events(load(spark, data_dir, "readings"), locations)


def fill_unobserved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute speed ratios for locations without readings, using nearby locations."""
    locations = load(spark, data_dir, "locations")
    return network.impute_speed_ratios(load(spark, data_dir, "readings"), locations)


def time_to_clear_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the travel time from each location to free-flowing traffic at current speeds."""
    locations = load(spark, data_dir, "locations")
    return network.compute_times_to_clear_road(
        load(spark, data_dir, "readings"), locations
    )
