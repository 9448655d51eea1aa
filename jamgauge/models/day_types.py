"""Clustering of locations by their hourly weekday traffic profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    zip_with,
)

from jamgauge.functions import clock
from jamgauge.operators.readings import filter_dated
from jamgauge.sources.scratch import materialize
from jamgauge.sources.table import Table

_HOURS_PER_DAY = 24
_NUM_RESTARTS = 10
_MAX_ITERATIONS = 100
# Restart k-means with a new seed while the fraction of unexplained variance exceeds this value.
_GOOD_FIT_THRESHOLD = 0.5


def working_day_profiles(readings: DataFrame) -> DataFrame:
    """Return `profile`, the mean weekday ratio per hour, for locations with all 24 hours."""
    hourly_means = (
        filter_dated(readings)
        .filter(col("ratio").between(0, 1) & ~clock.is_weekend("event_ts"))
        .groupBy("location", F.hour("event_ts").alias("hour"))
        .agg(avg("ratio").alias("ratio"))
    )
    sorted_by_hour = sort_array(collect_list(struct("hour", "ratio")))
    return (
        hourly_means.groupBy("location")
        .agg(avg("ratio").alias("mean_ratio"), sorted_by_hour["ratio"].alias("profile"))
        .filter(size("profile") == _HOURS_PER_DAY)
    )


def _cluster_profiles(profiles: DataFrame, types: int) -> DataFrame:
    variances = [var_pop(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)]
    total_sum_squares = profiles.agg(sum(variances) * count("*")).first()[0]
    if not total_sum_squares:
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=types, maxIter=_MAX_ITERATIONS, predictionCol="cluster", tol=0)
    fits = []
    for seed in range(_NUM_RESTARTS):
        model = k_means.setSeed(seed).fit(vectors)
        n_empty_clusters = model.summary.clusterSizes.count(0)
        fits.append((n_empty_clusters, model.summary.trainingCost, seed, model))
        has_valid_clusters = not n_empty_clusters or len(model.clusterCenters()) < types
        if (
            has_valid_clusters
            and model.summary.trainingCost <= _GOOD_FIT_THRESHOLD * total_sum_squares
        ):
            break
    return min(fits)[-1].transform(vectors).drop("features")


def cluster_places(readings: DataFrame, output: str, types: int = 5) -> DataFrame:
    """Return each location's k-means cluster and its distance to the centroid.

    `types` is the number of clusters. Centroids are written to `{output}/centres`.
    """
    assignments = _cluster_profiles(
        materialize(working_day_profiles(readings), "profiles"), types
    )
    centroid = array(*[avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)])
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("n_locations"), centroid.alias("centre")
    )
    centroids = (
        Table(readings.sparkSession, f"{output}/centres").replace(centroids).read()
    )
    squared_diffs = zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "location", "mean_ratio", "cluster", distance.alias("distance")
    )
