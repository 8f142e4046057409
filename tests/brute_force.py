"""Validate cluster assignments against a brute-force k-means baseline."""

import numpy as np


def standardise(points):
    std = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(std > 0, std, 1)


def compute_squared_centroid_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def estimate_min_kmeans_cost(points, k):
    """Return the lowest cost found by Lloyd's algorithm over many random restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        initial_centroids = points[rng.choice(len(points), k, replace=False)]
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(50):
            distances = compute_squared_centroid_distances(
                points, distances.argmin(axis=1)
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def assert_well_clustered(points, labels, k=3):
    z_scores = standardise(np.asarray(points, dtype=float))
    labels = np.unique(labels, return_inverse=True)[1]
    distances = compute_squared_centroid_distances(z_scores, labels)
    assert distances.shape[1] == k
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    cost = distances[np.arange(len(z_scores)), labels].sum()
    assert cost <= 1.02 * estimate_min_kmeans_cost(z_scores, k) + 1e-12
