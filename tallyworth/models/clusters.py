"""Deterministic k-means customer segmentation.

Spark ML initializes k-means from a sample that depends on partitioning, so customers could change segment
between two runs over the same orders. This module initializes from a bounded, hash-based sample instead, then
updates the centroids over all customers, with one aggregation per iteration, until they converge.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    get,
    lit,
    rint,
    sqrt,
)

from tallyworth.errors import NotConvergedError
from tallyworth.functions.numbers import sum_columns
from tallyworth.models.profiles import COORDINATES, build_customer_points, sample_points

INIT_SAMPLE_SIZE = 5000
INIT_ATTEMPTS = 4
MAX_ITERATIONS = 300

# K-means has converged when no centroid moves by more than this many standard deviations in an iteration.
CONVERGENCE_TOLERANCE = 0.003

# Centroid coordinates are summed in fixed point with this unit, so the result does not depend on row order.
_UNIT = 2.0**-24


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        np.square(centroids[:, [axis]] - points[:, axis])
        for axis in range(points.shape[1])
    )


def _has_converged(centroids: np.ndarray, new_centroids: np.ndarray) -> bool:
    return (
        np.linalg.norm(new_centroids - centroids, axis=1).max() <= CONVERGENCE_TOLERANCE
    )


def _run_local_kmeans(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ and Lloyd's algorithm on the sample. Return up to ``k`` centroids, none with an empty cluster."""
    centroids = sample[[rng.integers(len(sample))]]
    while (
        len(centroids) < k
        and (sq_distances := _squared_distances(sample, centroids).min(axis=0)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=sq_distances / sq_distances.sum())]
        )
    labels = _squared_distances(sample, centroids).argmin(axis=0)
    for _ in range(MAX_ITERATIONS):
        means = np.column_stack(
            [np.bincount(labels, coords) / np.bincount(labels) for coords in sample.T]
        )
        labels = _squared_distances(sample, means).argmin(axis=0)
        if not np.bincount(labels, minlength=len(means)).all():
            break
        centroids, previous = means, centroids
        if _has_converged(previous, centroids):
            break
    return centroids


def _init_centroids(
    points: DataFrame, n_customers: int, k: int, sample_size: int
) -> np.ndarray:
    sample = sample_points(points, sample_size / n_customers)
    if len(np.unique(sample, axis=0)) < k:
        distinct_points = (
            points.select(*COORDINATES).distinct().orderBy(*COORDINATES).limit(k)
        )
        sample = np.vstack([sample, distinct_points.collect()])
    candidates = [
        _run_local_kmeans(sample, k, np.random.default_rng(seed))
        for seed in range(INIT_ATTEMPTS)
    ]
    best = min(
        candidates,
        key=lambda centroids: round(
            _squared_distances(sample, centroids).min(axis=0).mean(), 9
        ),
    )
    return best[np.argsort(best.sum(axis=1))]


def _squared_distance(centroids_col: str, cluster: Column | int) -> Column:
    """Return a customer's squared distance to a centroid. ``centroids_col`` holds all centroids as a flat array."""
    offset = cluster * len(COORDINATES)
    return sum_columns(
        F.pow(col(name) - get(centroids_col, offset + axis), 2)
        for axis, name in enumerate(COORDINATES)
    )


def cluster_customers(
    orders: DataFrame,
    k: int = 6,
    sample_size: int = INIT_SAMPLE_SIZE,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each customer's ``cluster`` and ``distance`` to its centroid. Higher IDs tend to hold better customers.

    Raises:
        NotConvergedError: The centroids did not converge within ``max_steps`` iterations over all customers.
    """
    points, n_customers = build_customer_points(orders)
    if n_customers == 0:
        return points.select(
            "customer_id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    centroids = _init_centroids(points, n_customers, k, sample_size)

    sq_distances = array(
        *[_squared_distance("centres", cluster) for cluster in range(len(centroids))]
    )
    nearest_cluster = (array_position(sq_distances, array_min(sq_distances)) - 1).cast(
        "int"
    )
    fixed_point_means = [
        F.sum(rint(col(name) / _UNIT).cast("long")) * _UNIT / count("*")
        for name in COORDINATES
    ]
    for _ in range(max_steps):
        assigned = points.withColumn("centres", lit(centroids.ravel())).withColumn(
            "cluster", nearest_cluster
        )
        clusters = sorted(
            assigned.groupBy("cluster")
            .agg(*fixed_point_means, *map(avg, COORDINATES))
            .collect()
        )
        means, unrounded_means = np.hsplit(np.array(clusters)[:, 1:], 2)
        if len(means) < len(centroids):
            # Reinitialize empty clusters at the points farthest from their nearest centroid.
            point_distances = assigned.select(
                *COORDINATES, array_min(sq_distances).alias("gap")
            ).distinct()
            farthest = point_distances.orderBy(desc("gap"), *COORDINATES).take(
                len(centroids) - len(means)
            )
            means = np.vstack([means, np.array(farthest)[:, :-1]])
        elif _has_converged(centroids, means):
            distance = sqrt(_squared_distance("means", col("cluster"))).alias(
                "distance"
            )
            return assigned.withColumn("means", lit(unrounded_means.ravel())).select(
                "customer_id", "cluster", distance
            )
        centroids = means
    raise NotConvergedError(
        f"the centres of the clusters still moved after {max_steps} steps"
    )
