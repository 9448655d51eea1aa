"""Correlation and propagation of congestion between neighbouring locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    stddev_pop,
    try_divide,
    when,
)

from jamgauge.analytics import levels
from jamgauge.functions import clock
from jamgauge.functions.numbers import clamp, is_finite
from jamgauge.operators import block_solvers, graph
from jamgauge.operators.proximity import neighbour_pairs, pairs_within
from jamgauge.operators.readings import filter_dated, hourly
from jamgauge.operators.series import (
    RunningAggregate,
    with_running_aggregates,
    slice_hot_keys,
)
from jamgauge.rules import NEIGHBOUR_METRES
from jamgauge.sources.scratch import materialize

_VARIATION_EPSILON = 1e-9


def compute_neighbour_correlations(
    readings: DataFrame, locations: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute Pearson correlation of neighbours' hourly mean ratios; null if either is constant."""
    ratios = hourly(
        filter_dated(readings).filter(is_finite("ratio")), avg("ratio").alias("ratio")
    )
    ratios = materialize(
        ratios.select("location", "hour_start", "ratio"), "hourly-ratios"
    )
    eligible_keys = ratios.groupBy("location").count().filter(col("count") >= min_hours)
    eligible_locations = materialize(
        locations.join(eligible_keys, "location", "semi"), "places"
    )
    stddev_a = stddev_pop("a")
    stddev_b = stddev_pop("b")
    correlation = when(
        least(stddev_a, stddev_b) >= _VARIATION_EPSILON,
        clamp(try_divide(covar_pop("a", "b"), stddev_a * stddev_b), -1.0, 1.0),
    )
    return (
        materialize(neighbour_pairs(eligible_locations), "neighbours")
        .join(ratios.toDF("location_a", "hour", "a"), "location_a")
        .join(ratios.toDF("location_b", "hour", "b"), ["location_b", "hour"])
        .groupBy("location_a", "location_b")
        .agg(count("*").alias("n_hours"), correlation.alias("correlation"))
        .filter(col("n_hours") >= min_hours)
    )


def compute_onset_propagation(
    readings: DataFrame, locations: DataFrame, within_seconds: int = 30 * clock.MINUTE
) -> DataFrame:
    """Compute how often and how soon a jam onset is followed by one at each neighbouring location.

    This is a forward as-of join: source onsets are unioned with each target's onsets and matched to
    the next one, so the cost scales with the number of onsets rather than the number of onset pairs.
    """
    onsets = materialize(levels.onsets(readings), "onsets")
    onset_counts = onsets.groupBy("location").agg(count("*").alias("n_onsets"))
    onset_counts = materialize(onset_counts.join(locations, "location"), "places")
    edges = (
        pairs_within(onset_counts, onset_counts, NEIGHBOUR_METRES)
        .select("a.location", "a.n_onsets", "b.location")
        .toDF("source", "n_onsets", "target")
        .filter(col("source") != col("target"))
    )
    source_onsets = onsets.withColumnRenamed("location", "source").join(edges, "source")
    target_onsets = onsets.select(col("location").alias("target"), "event_ts")
    combined = materialize(
        source_onsets.unionByName(target_onsets, allowMissingColumns=True),
        "filed-onsets",
    )
    is_source = col("source").isNotNull()
    combined = combined.withColumns(
        {"asks": is_source, "onset": when(~is_source, col("event_ts"))}
    )
    matched = with_running_aggregates(
        slice_hot_keys(combined, ["target"], clock.to_fractional_days("event_ts")),
        ["target"],
        ["event_ts", "asks"],
        next_onset=RunningAggregate("min", "onset", "after"),
    )
    lag = col("next_onset") - col("event_ts")
    return (
        matched.filter(is_source & (lag <= clock.interval(within_seconds)))
        .groupBy("source", "target", "n_onsets")
        .agg(
            count("*").alias("n_followed"),
            avg(clock.duration_seconds(lag)).alias("avg_lag_seconds"),
        )
    )


def rank_congestion_sources(
    propagation: DataFrame, locations: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank on `compute_onset_propagation`, with edges from targets to sources.

    Teleportation and dangling nodes add the same amount to every location. That term is replaced
    with a constant 1 and scores are normalized at the end, avoiding a global sum in each iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be in [0, 1): {damping}")
    pairs = materialize(
        propagation.select("source", "target", "n_followed"), "spillover"
    )
    endpoints = stack(lit(2), "source", lit(1), "target", lit(0)).alias(
        "location", "n_targets"
    )
    target_counts = (
        pairs.select(endpoints)
        .groupBy("location")
        .agg(F.sum("n_targets").alias("n_targets"))
    )
    nodes = materialize(
        target_counts.join(locations, "location").withColumn(
            "node", monotonically_increasing_id()
        ),
        "nodes",
    )
    transition_prob = col("n_followed") / F.sum("n_followed").over(
        Window.partitionBy("target")
    )
    weighted_edges = (
        pairs.withColumn("weight", damping * transition_prob)
        .join(nodes.select("location", "node").toDF("target", "peer"), "target")
        .join(nodes.withColumnRenamed("location", "source"), "source")
        .select("node", "lat", "lon", "peer", "weight")
    )
    self_loops = nodes.select("node", "lat", "lon", "node", lit(0.0)).toDF(
        *weighted_edges.columns
    )
    edges = weighted_edges.unionByName(self_loops).withColumns(
        {"base": lit(1.0), "scale": lit(1.0)}
    )
    scores = graph.solve_fixed_point(edges, block_solvers.damped_sums, start=1.0)
    total = scores.agg(F.sum("value")).scalar()
    return nodes.join(scores, "node").select(
        "location", (col("value") / total).alias("score"), "n_targets"
    )
