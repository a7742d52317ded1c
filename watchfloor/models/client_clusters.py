"""K-means clustering of client IP addresses by request behaviour."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import map_lookup
from watchfloor.operators.requests import is_http_error
from watchfloor.sources.workspace import materialize

FEATURES = ("error_share", "post_share", "path_variety")
GRID_STEPS = 24
SEEDING_ITERATIONS = 100

Point = tuple[float, ...]


@dataclass(frozen=True)
class _ClusterStats:
    """Statistics for one cluster. ``cost`` sums squared distances to its centroid, and ``scatter`` to its mean."""

    centre_index: int
    mean: Point
    cost: float
    scatter: float
    varied: bool
    farthest: Point


def compute_client_features(requests: DataFrame) -> DataFrame:
    """Compute each IP's request count, error rate, POST rate and ratio of distinct paths to requests."""
    path_counts = requests.groupBy("ip", "path").agg(
        F.count("*").alias("sent"),
        F.count_if(is_http_error()).alias("errors"),
        F.count_if(F.col("method") == "POST").alias("posts"),
    )
    request_count = F.sum("sent")
    return path_counts.groupBy("ip").agg(
        request_count.alias("requests"),
        (F.sum("errors") / request_count).alias("error_share"),
        (F.sum("posts") / request_count).alias("post_share"),
        (F.count("*") / request_count).alias("path_variety"),
    )


def cluster_clients(
    clients: DataFrame,
    features: Sequence[str] = FEATURES,
    num_clusters: int = 4,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's k-means ``cluster`` and its ``distance`` from that cluster's mean.

    Features are ratios in [0, 1]. MLlib samples initial centroids per partition, so its result would depend on the
    partitioning; this initialisation depends only on the data. Iteration stops once reassigning all rows to their
    nearest mean would reduce the sum of squared distances by a fraction below ``tolerance``. While there are too few
    clusters, the farthest point of the cluster with the highest scatter becomes a new centroid, so the result has
    fewer than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    points = materialize(clients)
    centroids = _init_centroids(points, features, num_clusters)
    clusters = _compute_cluster_stats(points, features, centroids)
    while True:
        splittable = [cluster for cluster in clusters if cluster.varied]
        if not splittable:
            break
        new_centroids = [cluster.mean for cluster in clusters]
        if len(clusters) < num_clusters:
            new_centroids.append(
                max(splittable, key=lambda cluster: round(cluster.scatter, 6)).farthest
            )
        new_clusters = _compute_cluster_stats(points, features, new_centroids)
        old_cost = sum(cluster.scatter for cluster in clusters)
        new_cost = sum(cluster.cost for cluster in new_clusters)
        if len(clusters) == num_clusters and new_cost >= (1 - tolerance) * old_cost:
            break
        centroids, clusters = new_centroids, new_clusters

    # Renumber the clusters so that empty ones leave no gaps in the IDs.
    cluster_ids = {
        cluster.centre_index: cluster_id for cluster_id, cluster in enumerate(clusters)
    }
    squared_distances = _squared_distances(
        features, [cluster.mean for cluster in clusters] or centroids
    )
    clustered = points.withColumn(
        "cluster",
        map_lookup(_nearest_centroid(features, centroids), cluster_ids).cast("int"),
    )
    return clustered.withColumn("distance", F.sqrt(squared_distances[F.col("cluster")]))


def _init_centroids(
    points: DataFrame, features: Sequence[str], num_clusters: int
) -> list[Point]:
    """Fit initial centroids to a coarse, fixed-size histogram, which avoids most passes over the full data."""
    binned_features = [
        F.round(F.col(name) * GRID_STEPS) / GRID_STEPS for name in features
    ]
    histogram = np.array(
        sorted(points.groupBy(*binned_features).count().collect())
        or [(0.0,) * len(features) + (1,)]
    )
    bins = histogram[:, :-1]
    weights = histogram[:, -1]

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return ((bins[:, None] - centroids) ** 2).sum(axis=2)

    centroids = bins[[weights.argmax()]]
    while len(centroids) < min(num_clusters, len(bins)):
        centroids = np.vstack(
            [centroids, bins[squared_distances_to(centroids).min(axis=1).argmax()]]
        )
    for _ in range(SEEDING_ITERATIONS):
        assignments = squared_distances_to(centroids).argmin(axis=1)
        centroids = np.array(
            [
                np.average(bins, 0, weights * (assignments == index))
                for index in np.unique(assignments)
            ]
        )
    return [tuple(centroid) for centroid in centroids.tolist()]


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(features, centroid, strict=True)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _compute_cluster_stats(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> list[_ClusterStats]:
    """Compute statistics for each non-empty cluster in a single pass over the points."""
    points_with_cost = points.withColumn(
        "cost", F.array_min(_squared_distances(features, centroids))
    )
    summaries = points_with_cost.groupBy(_nearest_centroid(features, centroids)).agg(
        F.array(*map(F.avg, features)),
        F.sum("cost"),
        sum(map(F.var_pop, features)) * F.count("*"),
        F.array(*map(F.min, features)) != F.array(*map(F.max, features)),
        F.max(F.struct("cost", *features)),
    )
    clusters = []
    for index, mean, cost, scatter, has_variance, (_, *farthest) in sorted(
        summaries.collect()
    ):
        # Round the mean so that floating-point error from the summation order cannot break a tie.
        centroid = [round(value, 12) for value in mean] if has_variance else farthest
        clusters.append(
            _ClusterStats(
                index, tuple(centroid), cost, scatter, has_variance, tuple(farthest)
            )
        )
    return clusters
