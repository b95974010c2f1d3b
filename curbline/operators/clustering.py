"""Weighted k-means that is deterministic regardless of input order or partitioning."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    expr,
    from_json,
    lit,
    ln,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)


class ConvergenceError(RuntimeError):
    """The centroids did not converge within the maximum number of iterations."""


def kmeans(
    df: DataFrame,
    vector_col: str,
    weight_col: str,
    k: int,
    *,
    n_init: int = 8,
    max_iterations: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Add a ``cluster_id`` in ``[0, k)``. ``df`` is scanned repeatedly, so materialize it first.

    Lloyd's algorithm only finds a local optimum, so ``n_init`` k-means++ initializations run
    together, in one Spark job per iteration over all points. The lowest-cost run is used once it
    converges. Only the centroids are collected to the driver. With fewer than ``k`` distinct
    vectors, each one gets its own cluster.
    """
    points_df = df.select(
        col(vector_col).alias("vector"), col(weight_col).alias("weight")
    )
    centroids = _init_centroids(points_df, k, n_init, seed)
    if centroids is None:
        return df.withColumn("cluster_id", lit(0))
    for _ in range(max_iterations):
        new_centroids, costs = _update_centroids(points_df, centroids)
        # Runs that reach the same optimum differ in cost only by floating-point error.
        best_run = np.flatnonzero(costs <= costs.min() * (1 + 1e-9))[0]
        if np.allclose(
            new_centroids[best_run], centroids[best_run], rtol=1e-12, atol=1e-12
        ):
            nearest = _find_nearest_centroid(
                col(vector_col), _centroids_to_literal(centroids)[int(best_run)]
            )
            return df.withColumn("cluster_id", nearest.cluster)
        centroids = new_centroids
    raise ConvergenceError(f"k-means did not settle in {max_iterations} iterations")


def _init_centroids(
    points_df: DataFrame, k: int, n_init: int, seed: int
) -> np.ndarray | None:
    """Choose the initial centroids for each run with k-means++.

    Vectors are sampled in proportion to their weight times their squared distance to the nearest
    existing centroid. Sampling takes the smallest exponential variate, derived from a hash of the
    vector so that it is deterministic.
    """
    distinct_df = points_df.groupBy("vector").agg(F.sum("weight").alias("weight"))
    centroids = np.zeros((n_init, 0, 0))
    for i in range(k):
        sampling_weight = (
            col("weight") * col("nearest.distance") if i else col("weight")
        )
        vector_hash = xxhash64(lit(seed), lit(i), "start", "vector")
        sampling_key = (
            -ln((shiftrightunsigned(vector_hash, 11) + 1) / 2**53) / sampling_weight
        )
        candidates_df = _with_nearest_centroid(distinct_df, centroids).filter(
            sampling_weight > 0
        )
        samples = sorted(
            candidates_df.groupBy("start").agg(min_by("vector", sampling_key)).collect()
        )
        if len(samples) < n_init:
            break
        new_centroids = np.array([[vector] for _, vector in samples])
        centroids = (
            np.concatenate([centroids, new_centroids], axis=1) if i else new_centroids
        )
    return centroids if centroids.size else None


def _update_centroids(
    points_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's updated centroids (weighted means) and its cost before the update."""
    coordinates_df = _with_nearest_centroid(points_df, centroids).select(
        "start", "nearest.*", "weight", posexplode("vector").alias("axis", "value")
    )
    means_df = coordinates_df.groupBy("start", "cluster", "axis").agg(
        expr("sum(weight * value) / sum(weight)"), expr("sum(weight * distance)")
    )
    new_centroids = centroids.copy()
    costs = np.zeros(len(centroids))
    for run, cluster, axis, mean, cost in means_df.collect():
        new_centroids[run, cluster, axis] = mean
        costs[run] += cost * (axis == 0)
    return new_centroids, costs


def _with_nearest_centroid(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    per_run_df = points_df.select(
        "*", posexplode(_centroids_to_literal(centroids)).alias("start", "centres")
    )
    return per_run_df.withColumn(
        "nearest", _find_nearest_centroid(col("vector"), col("centres"))
    )


def _centroids_to_literal(centroids: np.ndarray) -> Column:
    return from_json(lit(json.dumps(centroids.tolist())), "array<array<array<double>>>")


def _find_nearest_centroid(vector: Column, centroids: Column) -> Column:
    def score_centroid(centroid: Column, cluster: Column) -> Column:
        squared_diffs = zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("distance"), cluster.alias("cluster"))

    return array_min(transform(centroids, score_centroid))
