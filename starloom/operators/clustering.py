"""Multi-start k-means in which all starts share each pass over the data.

Each pass computes the distance from every point to the centres of all active starts, and a single
aggregation by start and cluster returns the new centres. Only centres are collected to the driver.
Sampling is based on hashes of the points, so it does not depend on partitioning or row order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

MAX_ITERATIONS = 300
# A start has converged once the sum of its squared centre shifts, in z-scores, is below this.
TOLERANCE = 1e-6
# Means are rounded so that floating-point summation order does not affect the result.
DECIMALS = 10

Centres = Sequence[Sequence[float]]


@dataclass(frozen=True)
class KMeansResult:
    """A fitted model: the ``cluster`` assignment expression and cluster ``means`` as z-scores."""

    cluster: Column
    means: dict[int, dict[str, float]]


class _IterationResult(NamedTuple):
    """The sum of squared distances, and the centres and new means of the non-empty clusters."""

    cost: float
    centres: Centres
    means: Centres


def _z_score_expressions(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return a SQL z-score expression for each feature, or 0 for a constant feature."""
    stats = df.selectExpr(
        *(
            f"struct(avg(double({x})), stddev_pop({x}), min({x}) < max({x}))"
            for x in features
        )
    ).first()
    return [
        (
            f"(double({feature}) - {mean:.{DECIMALS}e}d) / {stddev:.{DECIMALS}e}d"
            if has_variance and stddev
            else "0d"
        )
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]


def _centres_to_sql(starts: Sequence[Centres]) -> str:
    """Encode all centres as one SQL value, so that every pass can reuse the same generated code."""
    return f"from_json('{json.dumps(starts)}', 'array<array<array<double>>>')"


def _nearest_centre_sql(
    axes: Sequence[str], num_centres: int, centres_sql: str = "centres"
) -> tuple[str, str]:
    """Return SQL for the squared distance to the nearest centre and for that centre's index."""
    distances = [
        " + ".join(
            f"pow({axis} - {centres_sql}[{index}][{dim}], 2)"
            for dim, axis in enumerate(axes)
        )
        for index in range(num_centres)
    ]
    min_distance = f"least({', '.join(distances)}, double('inf'))"
    cases = [
        f"WHEN {distance} THEN {index}" for index, distance in enumerate(distances)
    ]
    return min_distance, f"CASE {min_distance} {' '.join(cases)} END"


@dataclass(frozen=True)
class _WeightedPoints:
    """Distinct points, each with its row count as ``weight``."""

    rows: DataFrame
    axes: Sequence[str]

    def _aggregate(
        self, starts: Sequence[Centres], group_by: str, *aggregates: str
    ) -> list[tuple]:
        distance_sql, index_sql = _nearest_centre_sql(self.axes, len(starts[0]))
        query = f"""
            SELECT {group_by}, {", ".join(aggregates)}
            FROM (
                SELECT *, {distance_sql} AS distance, {index_sql} AS index
                FROM {{points}} LATERAL VIEW posexplode({_centres_to_sql(starts)}) AS start, centres
            )
            GROUP BY {group_by}"""
        return sorted(self.rows.sparkSession.sql(query, points=self.rows).collect())

    def draw(
        self, starts: Sequence[Centres], weight_sql: str, num_samples: int, seed: int
    ) -> list[Centres]:
        """Sample ``num_samples`` points per start, with probability proportional to ``weight_sql``.

        Each point gets an exponential variate with its weight as the rate, and the smallest is
        selected. A start gets no samples if all its weights are zero.
        """
        sample_exprs = []
        for sample_index in range(num_samples):
            random_bits = f"pmod(xxhash64({', '.join(self.axes)}, start, {sample_index}, {seed}), {1 << 52})"
            variate = f"try_divide(-ln(({random_bits} + 1) / {1 << 52}), {weight_sql})"
            sample_exprs.append(
                f"array({', '.join(f'min_by({axis}, {variate})' for axis in self.axes)})"
            )
        rows = self._aggregate(starts, "start", *sample_exprs)
        return [[point for point in points if None not in point] for _, *points in rows]

    def step(self, starts: Sequence[Centres]) -> list[_IterationResult]:
        """Run one iteration of Lloyd's algorithm for each start."""
        mean_sql = ", ".join(
            f"round(sum({x} * weight) / sum(weight), {DECIMALS})" for x in self.axes
        )
        rows = self._aggregate(
            starts, "start, index", f"array({mean_sql})", "sum(distance * weight)"
        )
        results = []
        for start, clusters in groupby(rows, lambda row: row.start):
            _, cluster_indices, means, costs = zip(*clusters, strict=True)
            cost = float(f"{sum(costs):.{DECIMALS}e}")
            results.append(
                _IterationResult(
                    cost, [starts[start][index] for index in cluster_indices], means
                )
            )
        return results


def _init_centres(
    points: _WeightedPoints, k: int, num_starts: int, seed: int
) -> list[Centres]:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each centre after the first is the lowest-cost of ``k`` sampled candidates.
    """
    starts = points.draw([[[0.0] * len(points.axes)]] * num_starts, "weight", 1, seed)
    for num_centres in range(1, k if starts else 0):
        samples = points.draw(starts, "weight * distance", k, seed + num_centres)
        if not all(samples):
            break
        trials = [
            [*start, candidate]
            for start, candidates in zip(starts, samples, strict=True)
            for candidate in candidates
        ]
        results = points.step(trials)
        starts = [
            min(results[offset : offset + k]).centres
            for offset in range(0, len(results), k)
        ]
    return starts


def fit_k_means(
    df: DataFrame, features: Sequence[str], k: int, starts: int, seed: int
) -> KMeansResult:
    """Fit k-means on the standardized ``features`` and return the lowest-cost start.

    There are ``k`` clusters unless the data has fewer distinct points. ``df`` is scanned twice.
    """
    z_scores = _z_score_expressions(df, features)
    axes = [f"axis_{dim}" for dim in range(len(z_scores))]
    distinct_points = (
        df.selectExpr(*z_scores)
        .toDF(*axes)
        .groupBy(*axes)
        .agg(F.count("*").alias("weight"))
    )
    points = _WeightedPoints(materialize(distinct_points), axes)
    initial_centres = _init_centres(points, k, starts, seed)
    if not initial_centres:
        return KMeansResult(F.lit(0), {})

    active = points.step(initial_centres)
    finished = []
    for _ in range(MAX_ITERATIONS):
        previous_results, active = active, []
        results = points.step([previous.means for previous in previous_results])
        for previous, current in zip(previous_results, results, strict=True):
            if len(current.centres) < len(previous.centres):
                finished.append(previous)
            elif (
                np.square(np.subtract(current.means, current.centres)).sum() < TOLERANCE
            ):
                finished.append(current)
            else:
                active.append(current)
        if not active:
            break
    best = min(finished + active)
    return KMeansResult(
        F.expr(
            _nearest_centre_sql(
                z_scores, len(best.centres), f"{_centres_to_sql([best.centres])}[0]"
            )[1]
        ),
        {
            index: dict(zip(features, mean, strict=True))
            for index, mean in enumerate(best.means)
        },
    )
