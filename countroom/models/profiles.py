"""Cluster booths by voting profile with a deterministic k-means.

Spark ML samples its initial centroids per partition, so its clusters depend on the file layout.
Here the centroids are initialised from a fixed-size histogram and all sums use exact decimals, so
the same booths produce the same clusters regardless of partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, floor, lit, struct

from countroom.functions.numbers import clamp
from countroom.functions.parties import PARTY_GROUPS
from countroom.keys import BOOTH_KEY
from countroom.operators.votes import MIN_BOOTH_VOTES
from countroom.scratch import materialize
from countroom.sources.election_data import ElectionData

_SHARE_COLUMNS = list(PARTY_GROUPS.values())
# Four shares determine the fifth, so the histogram has at most (20 + 1) ** 4 bins.
_HISTOGRAM_STEPS = 20
_NUM_RESTARTS = 10
# Every iteration lowers the error, so only rounding could make k-means reach this limit.
_MAX_ITERATIONS = 10_000
_CONVERGENCE_TOLERANCE = 0.001


def booth_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return each booth with enough votes, its cluster and the centroid's party group shares."""
    return cluster_booths(ElectionData(spark, data_dir).booth_summary, k)


def cluster_booths(booth_summary: DataFrame, k: int = 4) -> DataFrame:
    """Fit ``k`` centroids to the booths of all elections and assign each booth to the nearest."""
    profiles = materialize(
        booth_summary.filter(col("fp_votes") >= MIN_BOOTH_VOTES).select(
            *BOOTH_KEY,
            "fp_votes",
            *((col(name) / col("fp_votes")).alias(name) for name in _SHARE_COLUMNS),
        )
    )
    centroids = _fit_centroids(profiles, _init_centroids(profiles, k))
    centroid = array(*(lit(centroid) for centroid in centroids.tolist()))[
        col("cluster_id")
    ]
    assigned = _assign_clusters(profiles, centroids)
    return assigned.select(
        *BOOTH_KEY, "fp_votes", "cluster_id", centroid.alias("centre")
    )


def _fit_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm over all booths. Each iteration collects one row per cluster."""
    farthest = F.max(struct("distance", array(*_SHARE_COLUMNS).alias("profile")))
    for _ in range(_MAX_ITERATIONS):
        grouped = _assign_clusters(profiles, centroids).groupBy("cluster_id")
        clusters = grouped.agg(_mean_profile(), farthest.alias("farthest")).collect()
        new_centroids = centroids.copy()
        for cluster in clusters:
            new_centroids[cluster.cluster_id] = cluster.mean
        # Reinitialise an empty cluster at the booth farthest from its assigned centroid.
        empty_cluster_ids = set(range(len(centroids))) - {
            cluster.cluster_id for cluster in clusters
        }
        distance, profile = max(
            (cluster.farthest for cluster in clusters), default=(0, None)
        )
        if empty_cluster_ids and distance > 1e-16:
            new_centroids[min(empty_cluster_ids)] = profile
        elif np.abs(new_centroids - centroids).max() <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the squared ``distance`` to it."""
    cluster_distances = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        diffs = [col(name) - value for name, value in zip(_SHARE_COLUMNS, centroid)]
        distance = sum(diff * diff for diff in diffs)
        cluster_distances.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster_id"))
        )
    nearest = profiles.withColumn("nearest", array_min(array(*cluster_distances)))
    return nearest.select(*profiles.columns, "nearest.*")


def _init_centroids(profiles: DataFrame, k: int) -> np.ndarray:
    """Return the centroids of the best of several k-means++ runs over the profile histogram."""
    bin_key = [
        clamp(floor(col(name) * _HISTOGRAM_STEPS), 0, _HISTOGRAM_STEPS)
        for name in _SHARE_COLUMNS
    ]
    histogram = profiles.groupBy(bin_key[:-1]).agg(
        _mean_profile(), count("*").alias("booths")
    )
    bins = sorted(histogram.select("mean", "booths").collect())
    if not bins:
        return np.zeros((k, len(_SHARE_COLUMNS)))
    points, weights = (np.array(column, dtype=float) for column in zip(*bins))
    runs = (
        _weighted_k_means(points, weights, k, seed) for seed in range(_NUM_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1) + 1e-300
    for _ in range(_MAX_ITERATIONS):
        previous_centroids = centroids.copy()
        labels = squared_distances(centroids).argmin(axis=1)
        for cluster_id in np.unique(labels):
            in_cluster = labels == cluster_id
            centroids[cluster_id] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
        if np.array_equal(previous_centroids, centroids):
            return float(weights @ squared_distances(centroids).min(axis=1)), centroids
    raise RuntimeError(
        f"The starting centres did not settle in {_MAX_ITERATIONS} passes."
    )


def _mean_profile() -> Column:
    totals = (
        F.sum(col(name).cast("decimal(24,10)")).cast("double")
        for name in _SHARE_COLUMNS
    )
    return array(*(total / count("*") for total in totals)).alias("mean")
