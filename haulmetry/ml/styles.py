"""Cluster trucks by driving style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, stddev_pop

from haulmetry.functions.columns import all_not_null
from haulmetry.session import run_in_parallel
from haulmetry.sources.scratch import materialize


def cluster_styles(
    history: DataFrame, num_clusters: int = 4, num_runs: int = 5
) -> DataFrame:
    """Assign each truck to one of ``num_clusters`` k-means clusters by its engine speed mean and standard deviation.

    k-means only finds a local optimum, so the best of ``num_runs`` seeded runs is used. Clusters are
    numbered in ascending order of their centroid's mean speed.
    """
    truck_stats = materialize(
        history.filter(all_not_null("truck_id", "engine_speed"))
        .groupBy("truck_id")
        .agg(
            avg("engine_speed").alias("mean_speed"),
            stddev_pop("engine_speed").alias("std_speed"),
        )
    )
    centroids = (
        [(0.0, 0.0)]
        if truck_stats.isEmpty()
        else _fit_best_centroids(truck_stats, num_clusters, num_runs)
    )
    candidates_sql = ", ".join(
        f"struct(hypot(mean_speed - {mean!r}D, std_speed - {stddev!r}D) AS distance, "
        f"{cluster_no} AS cluster_no, {mean!r}D AS centre_mean, {stddev!r}D AS centre_std)"
        for cluster_no, (mean, stddev) in enumerate(centroids)
    )
    assigned = truck_stats.withColumn(
        "nearest", expr(f"array_min(array({candidates_sql}))")
    )
    return assigned.select(*truck_stats.columns, "nearest.*").drop("distance")


def _fit_best_centroids(
    truck_stats: DataFrame, num_clusters: int, num_runs: int
) -> list[tuple[float, float]]:
    features = VectorAssembler(
        inputCols=["mean_speed", "std_speed"], outputCol="features"
    ).transform(truck_stats)

    def fit(seed: int) -> tuple[float, list[tuple[float, float]]]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300, tol=1e-5
        ).fit(features)
        return model.summary.trainingCost, sorted(
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        )

    _, centroids = min(
        run_in_parallel(
            truck_stats.sparkSession, fit, [(seed,) for seed in range(num_runs)]
        )
    )
    return centroids
