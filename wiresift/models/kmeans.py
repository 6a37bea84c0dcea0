"""K-means that shares data scans across multiple initializations and values of k.

Spark ML's k-means runs one initialization (start) per fit, so ten starts cost ten times as many scans. Here a few
scans sample candidate centres from all rows, weighted by squared distance from the existing candidates
(k-means||, Bahmani et al., 2012), so that even a small, distant cluster is represented. Every row is then assigned
to its nearest candidate to build a weighted coreset, on which each start is fitted. The resulting centres are close
to convergence, so only a few more scans are needed to refine them on the full dataset.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from wiresift.models.matrix import Matrix, as_points, batched_feature_column
from wiresift.operators.partials import run_trials, summarize_partitions
from wiresift.operators.sampling import SEED, uniform_by_key
from wiresift.storage import read_arrays, write_arrays

NUM_STARTS = 10
MAX_ITERATIONS = 300
INIT_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 32
BATCH_ROWS = 2048

# A start has converged when the total squared shift of its centres is below this fraction of the mean feature variance.
TOLERANCE = 1e-4


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    return ((centres**2).sum(axis=1) - points @ (2 * centres.T)).argmin(axis=1)


def cluster_sums(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the points in each cluster."""
    return (labels == np.arange(k)[:, None]).astype(points.dtype) @ points


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _update_centres(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return the cluster means, keeping the current centre for empty clusters."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)


@dataclass(frozen=True)
class Census:
    """Cluster centres with additive per-cluster statistics: row count, vector sum and sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    @staticmethod
    def figures(
        points: np.ndarray, labels: np.ndarray, centres: np.ndarray
    ) -> np.ndarray:
        """Compute one row of statistics per cluster: size, cost and feature sums."""
        offsets = centres.take(labels, axis=0)
        offsets -= points
        sizes, costs = (
            np.bincount(labels, weights, len(centres))
            for weights in (None, squared_norms(offsets))
        )
        return np.column_stack(
            [sizes, costs, cluster_sums(points, labels, len(centres))]
        )

    @classmethod
    def of(cls, centres: np.ndarray, stats: np.ndarray) -> "Census":
        return cls(centres, stats[:, 0], stats[:, 2:], stats[:, 1])

    @property
    def means(self) -> np.ndarray:
        return _update_centres(self.centres, self.sizes, self.sums)

    @property
    def spreads(self) -> np.ndarray:
        """The mean squared distance of each cluster's rows from the cluster mean."""
        return (
            self.costs / np.maximum(self.sizes, 1)
            - squared_norms(self.means - self.centres)
        ).clip(min=0)

    @property
    def variance(self) -> float:
        """The mean variance of the features over all rows."""
        between_cluster = squared_norms(
            self.means - self.sums.sum(axis=0) / self.sizes.sum()
        )
        return float(
            np.average(self.spreads + between_cluster, weights=self.sizes)
            / self.centres.shape[1]
        )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), adding the lowest-cost sampled candidate at each step."""
    norms = squared_norms(points)
    chosen = []
    distances = np.inf
    cumulative_weights = weights.cumsum()
    num_candidates = 1
    for _ in range(k):
        candidates = np.searchsorted(
            cumulative_weights, rng.random(num_candidates) * cumulative_weights[-1]
        )
        costs = np.minimum(
            distances,
            (norms[candidates, None] + norms - 2 * points[candidates] @ points.T).clip(
                min=0
            ),
        )
        best = (costs @ weights).argmin()
        chosen.append(candidates[best])
        distances = costs[best]
        cumulative_weights = (costs[best] * weights).cumsum()
        num_candidates = 2 + int(np.log(k))
    return points[chosen]


def fit_single_start(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iterations: int,
    seed: int,
    start_index: int,
) -> tuple[np.ndarray, float]:
    """Fit one start in memory and return its centres and inertia. Sums are updated only for reassigned points."""
    centres = _init_centres(
        points, weights, k, np.random.default_rng([seed, k, start_index])
    )
    tolerance = TOLERANCE * points.var(axis=0).mean()
    labels = nearest(points, centres)
    weighted_points = points * weights[:, None]
    sums = cluster_sums(weighted_points, labels, k)
    for _ in range(max_iterations):
        centres, prev_centres = (
            _update_centres(centres, np.bincount(labels, weights, k), sums),
            centres,
        )
        labels, prev_labels = nearest(points, centres), labels
        if ((centres - prev_centres) ** 2).sum() <= tolerance:
            break
        changed = labels != prev_labels
        reassigned = weighted_points[changed]
        sums += cluster_sums(reassigned, labels[changed], k) - cluster_sums(
            reassigned, prev_labels[changed], k
        )
    return centres, float(weights @ squared_norms(points - centres[labels]))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    )


def _sample_candidates(
    matrix: Matrix, existing: np.ndarray, count: int, uniform_expr: str
) -> np.ndarray:
    """Sample up to ``count`` new candidate centres, weighted by squared distance from the nearest ``existing`` one."""

    def merge_samples(*samples: tuple) -> tuple:
        sort_keys, points = map(np.concatenate, zip(*samples))
        selected = np.argsort(sort_keys)[:count]
        return sort_keys[selected], points[selected]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _slice_batches(batches):
            points = as_points(batch["features"])
            uniform_draws = batch["ticket"].to_numpy()
            weights = (
                squared_norms(points - existing[nearest(points, existing)])
                if len(existing)
                else np.ones(len(points))
            )
            is_new = weights > 0
            yield merge_samples(
                (-np.log1p(-uniform_draws[is_new]) / weights[is_new], points[is_new])
            )

    _, candidates = summarize_partitions(
        matrix.frame.selectExpr("features", f"{uniform_expr} AS ticket"),
        sample_partition,
        merge_samples,
    )
    return np.unique(candidates, axis=0)


def _compute_cluster_stats(
    matrix: Matrix, centre_sets: Sequence[np.ndarray]
) -> list[Census]:
    """Compute cluster statistics for each set of centres in a single scan of all rows."""

    def compute_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _slice_batches(batches):
            points = as_points(batch["features"])
            yield tuple(
                Census.figures(points, nearest(points, centres), centres)
                for centres in centre_sets
            )

    return list(
        map(
            Census.of,
            centre_sets,
            summarize_partitions(matrix.frame.select("features"), compute_batch_stats),
        )
    )


def _build_coreset(matrix: Matrix, k: int, seed: int) -> Census:
    candidates = np.zeros((0, matrix.width))
    for init_round in range(INIT_ROUNDS):
        uniform_expr = uniform_by_key(matrix.key, seed, f"landmarks {init_round}")
        candidates = np.vstack(
            [
                candidates,
                _sample_candidates(
                    matrix, candidates, CANDIDATES_PER_CLUSTER * k, uniform_expr
                ),
            ]
        )
    return _compute_cluster_stats(matrix, [candidates])[0]


def _round_cost(cost: float) -> float:
    """Round to 8 significant digits so that floating-point noise does not break ties between equivalent starts."""
    return float(f"{cost:.8g}")


def fit_clusterings(
    matrix: Matrix,
    k_values: Sequence[int],
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> list[Census]:
    """For each k, return the cluster statistics of the start with the lowest inertia over all rows."""
    matrix.require_content()
    coreset = _build_coreset(matrix, max(k_values), seed)
    points, weights = coreset.means, coreset.sizes
    coreset_fits = run_trials(
        matrix.spark,
        list(product(k_values, range(num_starts))),
        lambda trial: fit_single_start(
            points, weights, trial[0], max_iterations, seed, trial[1]
        ),
    )
    distinct_centres: dict[tuple, np.ndarray] = {}
    for centres, cost in coreset_fits:
        distinct_centres.setdefault((len(centres), _round_cost(cost)), centres)

    clusterings = _compute_cluster_stats(matrix, list(distinct_centres.values()))
    for _ in range(max_iterations):
        shifts = [
            squared_norms(stats.means - stats.centres).sum() for stats in clusterings
        ]
        unconverged = np.flatnonzero(
            np.array(shifts) > TOLERANCE * coreset.variance + np.finfo(float).eps
        )
        if not len(unconverged):
            break
        for i, stats in zip(
            unconverged,
            _compute_cluster_stats(matrix, [clusterings[i].means for i in unconverged]),
        ):
            clusterings[i] = stats
    sorted_by_cost = sorted(
        clusterings, key=lambda stats: _round_cost(stats.costs.sum())
    )
    return [
        next(stats for stats in sorted_by_cost if len(stats.centres) == k)
        for k in k_values
    ]


@dataclass(frozen=True)
class KMeans:
    """A fitted k-means model, with one row of ``centres`` per cluster."""

    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: Matrix,
        k: int,
        num_starts: int = NUM_STARTS,
        max_iterations: int = MAX_ITERATIONS,
        seed: int = SEED,
    ) -> "KMeans":
        """Fit ``k`` clusters, keeping the start with the lowest sum of squared distances over all rows."""
        return cls(
            fit_clusterings(matrix, [k], num_starts, max_iterations, seed)[0].centres
        )

    def cluster(self) -> Column:
        """Return a column with the index of the centre nearest to ``features``."""
        return batched_feature_column(partial(nearest, centres=self.centres)).cast(
            "int"
        )

    def squared_distance(self) -> Column:
        centres = self.centres
        return batched_feature_column(
            lambda points: ((points - centres[nearest(points, centres)]) ** 2).sum(
                axis=1
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(spark, path, centres=self.centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeans":
        return cls(read_arrays(spark, path)["centres"])
