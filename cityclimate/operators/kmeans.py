"""K-means with a given initial assignment, so results are deterministic and independent of partitioning."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, count, expr, lit, struct, transform

# Clustering has converged once at most this fraction of the points would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Centroids are rounded to this many decimals to mask differences in floating-point summation order.
_DECIMALS = 9

# Tolerance, relative to a point's magnitude, within which it is treated as equal to its centroid.
_EPSILON = 1e-8


def centroid_distances(vector_col: str, centroids: np.ndarray) -> Column:
    """Return an array of Euclidean distances from a vector to each centroid."""
    centroids_sql = (
        f"from_json('{json.dumps(centroids.tolist())}', 'array<array<double>>')"
    )
    sq_dist_sql = f"aggregate(zip_with({vector_col}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, part) -> total + part)"
    return expr(f"transform({centroids_sql}, centre -> sqrt({sq_dist_sql}))")


def _nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    distances = transform(
        centroid_distances(vector_col, centroids),
        lambda distance, index: struct(distance, index.alias("index")),
    )
    return array_min(distances)["index"]


def _update_centroids(
    points_df: DataFrame, vector_col: str, dim: int, old: Column, new: Column
) -> tuple[np.ndarray, float]:
    """Compute the non-empty ``new`` clusters' centroids and the fraction reassigned from ``old`` in one pass."""
    means = expr(
        f"array({', '.join(f'avg({vector_col}[{index}])' for index in range(dim))})"
    )
    grouped = points_df.select(vector_col, old.alias("old"), new.alias("new")).groupBy(
        "new"
    )
    cluster_stats = sorted(
        grouped.agg(count("*"), expr("count_if(old != new)"), means).collect()
    )
    _, sizes, reassigned_counts, centroids = zip(*cluster_stats)
    return np.round(centroids, _DECIMALS), sum(reassigned_counts) / sum(sizes)


def refine_clusters(
    points_df: DataFrame, vector_col: str, dim: int, assignment: Column, k: int
) -> tuple[Column, np.ndarray]:
    """Refine the cluster ``assignment`` of materialized points with Lloyd's algorithm, one aggregation per iteration.

    Returns an expression for each point's final zero-based cluster id, and the cluster centroids.
    An empty cluster is reinitialized with the point farthest from its nearest centroid, so there are
    fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    centroids, _ = _update_centroids(points_df, vector_col, dim, assignment, assignment)
    assignment = unassigned = lit(-1)
    while True:
        if len(centroids) < k:
            farthest = F.max(
                struct(array_min(centroid_distances(vector_col, centroids)), vector_col)
            )
            distance, outlier = points_df.agg(farthest).first()[0]
            if distance > _EPSILON * (1 + np.abs(outlier).max()):
                centroids = np.vstack([centroids, outlier])
                assignment = unassigned
        new_assignment = _nearest_centroid(vector_col, centroids)
        new_centroids, reassigned_fraction = _update_centroids(
            points_df, vector_col, dim, assignment, new_assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            return assignment, centroids
        assignment = (
            new_assignment if len(new_centroids) == len(centroids) else unassigned
        )
        centroids = new_centroids
