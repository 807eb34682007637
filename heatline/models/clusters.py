"""K-means clustering of sensors by temperature mean and standard deviation."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.scratch import materialize

Centroid = tuple[float, float]

_CONVERGENCE_TOLERANCE_DEGREES = 1e-4
_MAX_ABS_DEGREES = 1e140
_MAX_ITERATIONS = 1_000


def cluster_sensors(readings: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each sensor to a k-means cluster, numbered by ascending centroid temperature.

    No cluster is empty. There are fewer than ``n_clusters`` only if there are too few distinct
    points. Sensors with values too large for the distance calculation get a null cluster.
    """
    profiles = readings.groupBy("sensor_id").agg(
        F.avg("temperature").alias("mean_temperature"),
        F.stddev_pop("temperature").alias("spread"),
    )
    sensors = materialize(profiles, "sensor-profiles")
    is_in_range = F.abs("mean_temperature") + F.col("spread") < _MAX_ABS_DEGREES
    points = sensors.where(is_in_range)
    centroids = _refine_centroids(points, _fit_kmeans(points, n_clusters), n_clusters)
    assignments = _with_nearest_centroid(points, sorted(centroids)).drop("distance")
    return assignments.unionByName(
        sensors.where(~is_in_range), allowMissingColumns=True
    )


def _fit_kmeans(points: DataFrame, n_clusters: int) -> list[Centroid]:
    if points.isEmpty():
        return []
    kmeans = KMeans(
        k=n_clusters,
        seed=0,
        tol=_CONVERGENCE_TOLERANCE_DEGREES / 100,
        maxIter=_MAX_ITERATIONS,
    )
    features = array_to_vector(F.array("mean_temperature", "spread")).alias("features")
    model = kmeans.fit(points.select(features))
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], n_clusters: int
) -> list[Centroid]:
    """Iterate until each centroid is its cluster's mean, reseeding clusters MLlib left empty."""
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            _with_nearest_centroid(points, centroids)
            .groupBy("centre_mean", "centre_spread")
            .agg(
                F.expr("struct(avg(mean_temperature), avg(spread)) AS mean"),
                F.expr("max(struct(distance, mean_temperature, spread)) AS farthest"),
            )
            .collect()
        )
        centroids = [tuple(cluster.mean) for cluster in clusters]
        if not all(_has_converged(cluster[:2], cluster.mean) for cluster in clusters):
            continue
        distance, *farthest_point = max(
            (cluster.farthest for cluster in clusters), default=[0]
        )
        if (
            len(clusters) == n_clusters
            or distance <= _CONVERGENCE_TOLERANCE_DEGREES / 1_000
        ):
            return [cluster[:2] for cluster in clusters]
        centroids.append(tuple(farthest_point))
    raise RuntimeError("The clusters did not settle.")


def _has_converged(centroid: Centroid, mean: Centroid) -> bool:
    return all(
        math.isclose(a, b, abs_tol=_CONVERGENCE_TOLERANCE_DEGREES)
        for a, b in zip(centroid, mean)
    )


def _with_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    candidates_sql = ", ".join(
        f"struct(hypot(mean_temperature - {mean!r}D, spread - {stddev!r}D), {cluster_no}, "
        f"{mean!r}D, {stddev!r}D)"
        for cluster_no, (mean, stddev) in enumerate(centroids, 1)
    )
    struct_type = "struct<distance: double, cluster_no: int, centre_mean: double, centre_spread: double>"
    nearest = F.expr(
        f"array_min(CAST(array({candidates_sql}) AS array<{struct_type}>))"
    )
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")
