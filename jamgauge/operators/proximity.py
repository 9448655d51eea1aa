"""Geospatial distance joins, implemented as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
    struct,
)

from jamgauge.functions.geo import cartesian, distance_metres
from jamgauge.operators.skew import (
    find_oversized_keys,
    explode_salts,
    with_salt,
    with_key_sizes,
)
from jamgauge.rules import NEIGHBOUR_METRES
from jamgauge.session import PARALLEL_TASKS, ROWS_PER_BUCKET, get_tuning
from jamgauge.sources.scratch import materialize

POINT = ["lat", "lon"]
_CUBE_KEYS = ["x", "y", "z"]
_ROUNDING_MARGIN_METRES = 0.001


def _with_cartesian_coordinates(
    df: DataFrame, alias: str, on: Sequence[str]
) -> DataFrame:
    return df.select(
        struct(*df.columns).alias(alias), *on, *cartesian(col("lat"), col("lon"))
    )


def _join_on_cube(
    probe_df: DataFrame, build_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join on the grid cube, salting oversized cubes to spread them across tasks."""
    oversized_keys = find_oversized_keys(build_df, join_keys)
    if not oversized_keys:
        return probe_df.join(build_df, join_keys)
    spark = build_df.sparkSession
    salted_keys = [*join_keys, "salt"]
    n_salts = ceil(col("key_size") / get_tuning(spark, ROWS_PER_BUCKET))
    build_df = with_salt(
        with_key_sizes(build_df, join_keys, oversized_keys), n_salts, spread_by="b"
    )
    probe_df = explode_salts(
        with_key_sizes(probe_df, join_keys, oversized_keys), n_salts
    )
    # This join has high fan-out, so Spark must not coalesce partitions based on their input size.
    repartitioned = probe_df.repartition(
        get_tuning(spark, PARALLEL_TASKS), *salted_keys
    )
    return repartitioned.join(build_df.hint("shuffle_hash"), salted_keys)


def pairs_within(
    left: DataFrame, right: DataFrame, max_metres: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of rows `a` of `left` and `b` of `right` within `max_metres`, with distance_m.

    Space is divided into cubes twice as wide as the search radius, so a row probes at most eight. A
    chord is never longer than its great-circle arc, so no pair is missed. Rows must also match on
    the join keys in `on`.
    """
    radius = max_metres + _ROUNDING_MARGIN_METRES
    cube_size = 2 * radius
    probe_df = _with_cartesian_coordinates(left, "a", on)
    build_df = _with_cartesian_coordinates(right, "b", on)
    for axis in _CUBE_KEYS:
        build_df = build_df.withColumn(axis, floor(col(axis) / cube_size))
        low = floor((col(axis) - radius) / cube_size)
        high = floor((col(axis) + radius) / cube_size)
        probe_df = probe_df.withColumn(axis, explode(sequence(low, high)))
    distance = distance_metres(col("a.lat"), col("a.lon"), col("b.lat"), col("b.lon"))
    return (
        _join_on_cube(probe_df, build_df, [*on, *_CUBE_KEYS])
        .select("a", "b", distance.alias("distance_m"))
        .filter(col("distance_m") <= max_metres)
    )


def neighbour_pairs(
    locations: DataFrame, max_metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Return location_a, location_b and distance_m for each pair of neighbours, with a < b."""
    return (
        pairs_within(locations, locations, max_metres)
        .filter(col("a.location") < col("b.location"))
        .select(
            col("a.location").alias("location_a"),
            col("b.location").alias("location_b"),
            "distance_m",
        )
    )


def aggregate_by_point(
    locations: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate locations by coordinates and the `per` columns, giving each group a unique `node`.

    Graph jobs link points instead of locations, so locations sharing a point don't form a clique.
    """
    points = locations.groupBy(*POINT, *per).agg(*aggregates)
    return materialize(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )
