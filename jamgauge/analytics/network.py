"""Graph analytics over networks of neighbouring locations, with no limit on path length.

Graph nodes are distinct coordinates (points). Co-located locations are aggregated into one point
first and the results are joined back to them, so they never multiply the number of edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from jamgauge.analytics.maps import get_geocoded_snapshot
from jamgauge.functions import clock
from jamgauge.functions.congestion import is_high
from jamgauge.functions.numbers import clamp, finite_or_null, is_finite
from jamgauge.operators import block_solvers, graph, snapshot
from jamgauge.operators.proximity import POINT, aggregate_by_point, pairs_within
from jamgauge.rules import LOW, NEIGHBOUR_METRES
from jamgauge.sources.scratch import materialize

_HALF_HOUR = 30 * clock.MINUTE
_KMH_PER_METRE_PER_SECOND = 3.6


def _build_neighbour_edges(points: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Return one edge per pair of neighbouring points: node, peer and the node's coordinates."""
    return (
        pairs_within(points, points, NEIGHBOUR_METRES, on)
        .select("a.node", col("b.node").alias("peer"), "a.lat", "a.lon")
        .filter(col("node") < col("peer"))
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(graph.components(materialize(edges, "edges")), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def find_congested_areas(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign each currently HIGH location to its connected component of HIGH locations."""
    latest_readings = get_geocoded_snapshot(
        readings, locations, ["congestion_level", "vehicles"]
    )
    congested = materialize(latest_readings.filter(is_high()), "jammed")
    points = aggregate_by_point(
        congested,
        F.min("location").alias("first"),
        count("*").alias("size"),
        F.sum("vehicles").alias("load"),
    )
    node_components = _with_component(points, _build_neighbour_edges(points))
    clusters = node_components.groupBy("component").agg(
        F.min("first").alias("cluster"),
        F.sum("size").alias("cluster_size"),
        F.sum("load").alias("cluster_vehicles"),
    )
    return (
        congested.join(node_components, POINT)
        .join(materialize(clusters, "areas"), "component")
        .select("location", "cluster", "cluster_size", "cluster_vehicles")
    )


def _find_congested_cells(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one cell per geocoded location and half-hour bucket (`time`) with a HIGH reading.

    `goes_on` is true if the location was also HIGH in the next bucket.
    """
    next_bucket = lead("time").over(Window.partitionBy("location").orderBy("time"))
    return (
        readings.filter(is_high() & col("event_ts").isNotNull())
        .select("location", clock.time_bucket("event_ts", _HALF_HOUR).alias("time"))
        .distinct()
        .withColumn("goes_on", next_bucket.eqNullSafe(col("time") + 1))
        .join(locations, "location")
    )


def _build_spatiotemporal_edges(nodes: DataFrame) -> DataFrame:
    """Link each node to same-bucket neighbours, and to its next bucket if the jam continues."""
    successors = nodes.select(*POINT, col("time") - 1, "node").toDF(
        *POINT, "time", "peer"
    )
    temporal_edges = nodes.filter("goes_on").join(successors, [*POINT, "time"])
    return _build_neighbour_edges(nodes, on=["time"]).unionByName(
        temporal_edges.select("node", "peer", *POINT)
    )


def _aggregate_events(cells: DataFrame) -> DataFrame:
    """Aggregate the cells of each `component` into one jam event."""
    spatial_stats = cells.groupBy("component").agg(
        F.min(struct("time", "location"))["location"].alias("origin"),
        count_distinct("location").alias("n_locations"),
    )
    temporal_stats = (
        cells.groupBy("component", "time")
        .count()
        .groupBy("component")
        .agg(
            clock.time_bucket_start(F.min("time"), _HALF_HOUR).alias("start_ts"),
            clock.time_bucket_start(F.max("time") + 1, _HALF_HOUR).alias("end_ts"),
            F.sum("count").alias("n_cells"),
            F.max("count").alias("peak_locations"),
        )
    )
    return spatial_stats.join(temporal_stats, "component").select(
        "origin", "start_ts", "end_ts", "n_cells", "n_locations", "peak_locations"
    )


def detect_jam_events(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Detect jam events as connected components of a spatiotemporal graph of cells.

    A cell is a half-hour bucket in which a location was HIGH. It is linked to neighbouring cells in
    the same bucket and to the same location's cell in the next bucket.
    """
    cells = materialize(_find_congested_cells(readings, locations), "cells")
    join_keys = [*POINT, "time"]
    nodes = aggregate_by_point(cells, bool_or("goes_on").alias("goes_on"), per=["time"])
    node_components = _with_component(nodes, _build_spatiotemporal_edges(nodes))
    labelled_cells = cells.join(node_components, join_keys).select(
        "component", "time", "location"
    )
    return _aggregate_events(materialize(labelled_cells, "traced-cells"))


def impute_speed_ratios(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each geocoded location's ratio, imputing missing ones as the mean of its neighbours'.

    Ratios are offset by 1 for the solver. Nodes not connected to any observed location then keep
    the initial value 0 and are marked 'unknown', which avoids a separate connected components pass.
    """
    observed = snapshot.of_history(readings, ["ratio"])
    location_ratios = locations.join(observed, "location", "left")
    location_ratios = materialize(
        location_ratios.withColumn("ratio", clamp(col("ratio"), 0.0, 1.0)), "places"
    )
    points = aggregate_by_point(
        location_ratios,
        count("*").alias("size"),
        count_if(col("ratio").isNull()).cast("double").alias("blanks"),
        coalesce(F.sum(col("ratio") + 1), lit(0.0)).alias("known"),
    )
    # Edges include self-loops. Summing the equations of a point's unobserved locations makes the
    # linear system symmetric.
    node_window = Window.partitionBy("a.node")
    n_missing = col("a.blanks")
    edges = (
        pairs_within(points.filter(col("blanks") > 0), points, NEIGHBOUR_METRES)
        .select(
            "a.node",
            "a.lat",
            "a.lon",
            col("b.node").alias("peer"),
            (n_missing * col("b.blanks")).alias("weight"),
            (n_missing * F.sum("b.known").over(node_window)).alias("base"),
            (n_missing * F.sum("b.size").over(node_window)).alias("scale"),
        )
        .filter(col("weight") > 0)
    )
    solution = graph.balance(edges)
    estimates = points.join(solution.filter(col("value") > 0.5), "node").select(
        *POINT, clamp(col("value") - 1, 0.0, 1.0).alias("estimate")
    )
    status = (
        when(col("ratio").isNotNull(), "observed")
        .when(col("estimate").isNotNull(), "estimated")
        .otherwise("unknown")
    )
    return location_ratios.join(estimates, POINT, "left").select(
        "location", status.alias("status"), coalesce("ratio", "estimate").alias("ratio")
    )


def compute_times_to_clear_road(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the shortest travel time in seconds to a LOW location, or null if none is reachable.

    Only locations with a finite, positive speed are included. Half of each edge is travelled at
    each endpoint's speed. Moving between co-located locations takes no time, so a point uses the
    maximum speed of its locations.
    """
    speed = col("current_speed")
    latest_readings = get_geocoded_snapshot(
        readings, locations, ["congestion_level", "current_speed"]
    )
    latest_readings = materialize(
        latest_readings.filter(is_finite(speed) & (speed > 0)), "places"
    )
    points = aggregate_by_point(
        latest_readings,
        (1 / F.max(speed)).alias("pace"),
        bool_or(col("congestion_level").eqNullSafe(LOW)).alias("clear"),
    )
    distance_m = col("distance_m")
    travel_seconds = (
        _KMH_PER_METRE_PER_SECOND / 2 * distance_m * (col("a.pace") + col("b.pace"))
    )
    edges = pairs_within(points, points, NEIGHBOUR_METRES).select(
        "a.node",
        "a.lat",
        "a.lon",
        col("b.node").alias("peer"),
        when(distance_m > 0, travel_seconds).otherwise(0.0).alias("weight"),
        when(col("a.clear"), 0.0).otherwise(float("inf")).alias("base"),
        lit(1.0).alias("scale"),
    )
    solution = graph.solve_fixed_point(
        edges, block_solvers.least_costs, start=float("inf")
    )
    return latest_readings.join(points.join(solution, "node"), POINT).select(
        "location",
        col("congestion_level").alias("level"),
        finite_or_null("value").alias("seconds"),
    )
