"""Hyperparameter search for the three unsupervised models.

Trials are distributed across the cluster and evaluated on a single random sample of bounded size; only the best
configuration is then fitted on all rows. Parameters are sampled with a seeded generator, so searches are reproducible.
"""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from wiresift.models import isolation_forest, kmeans
from wiresift.models.autoencoder import AutoencoderSettings, trial_error
from wiresift.models.matrix import Matrix
from wiresift.models.silhouette import squared_silhouette, squared_silhouettes
from wiresift.operators.partials import run_trials
from wiresift.operators.sampling import SEED
from wiresift.session import create_small_dataframe

Parameters = dict[str, Any]

NUM_TRIALS = 20
SAMPLE_ROWS = 50_000
AUTOENCODER_SAMPLE_ROWS = 20_000
SINGLE_CLUSTER_SCORE = -1.0

# Hyperparameter search spaces.
TREE_STEP = 50
TREE_COUNTS = range(50, 501, TREE_STEP)
TREE_SAMPLES = ("auto", "0.5", "0.7", "0.9")
FEATURE_FRACTIONS = (0.5, 1.0)
START_COUNTS = range(5, 21)
ITERATION_LIMITS = range(100, 501, 50)
# Per layer: (min fraction of the feature count, max fraction of the feature count, min width).
LAYER_WIDTHS = {
    "hidden1": (0.3, 0.7, 16),
    "hidden2": (0.1, 0.4, 8),
    "latent": (0.05, 0.3, 8),
}
LEARNING_RATES = (1e-4, 1e-2)
BATCH_SIZES = (64, 128, 256, 512)
DROPOUTS = (0.0, 0.3)
EPOCH_LIMITS = range(10, 51, 10)
SEARCH_PATIENCE = 5

# Number of n_estimators values to try for each (max_samples, max_features) pair.
TREE_COUNTS_PER_KIND = 3

TYPE_NAMES = {int: "int", float: "double", str: "string"}


@dataclass(frozen=True)
class SearchResult:
    """Ordered trials and their scores. Trials cut off by the time limit have a score of None."""

    sample_rows: int
    trials: list[Parameters]
    metric: str
    scores: list[float | None]

    @property
    def best(self) -> int:
        """The index of the trial with the lowest loss or highest silhouette. Ties go to the earliest trial."""
        completed = [
            index for index, score in enumerate(self.scores) if score is not None
        ]
        if not completed:
            raise TimeoutError("No trial finished within the time limit.")
        return (min if self.metric == "loss" else max)(
            completed, key=self.scores.__getitem__
        )

    @property
    def training_parameters(self) -> Parameters:
        """The best trial's parameters, with any ``max_samples`` also resolved to a row count in ``tree_rows``."""
        best_params = self.trials[self.best]
        if "max_samples" not in best_params:
            return best_params
        return best_params | {
            "tree_rows": rows_per_tree(best_params["max_samples"], self.sample_rows)
        }

    def summary(self) -> dict[str, Any]:
        return {
            "trials": sum(score is not None for score in self.scores),
            "sample_rows": self.sample_rows,
            "best_params": self.trials[self.best],
            "best_score": self.scores[self.best],
            "training_params": self.training_parameters,
        }

    def table(self, spark: SparkSession) -> DataFrame:
        fields = ", ".join(
            f"{name} {TYPE_NAMES[type(value)]}"
            for name, value in self.trials[0].items()
        )
        rows = [
            (index + 1, self.sample_rows, *trial.values(), score, index == self.best)
            for index, (trial, score) in enumerate(zip(self.trials, self.scores))
        ]
        return create_small_dataframe(
            spark,
            rows,
            f"trial int, sample_rows bigint, {fields}, {self.metric} double, best boolean",
        )


class ClusteringMetrics(NamedTuple):
    """Cohesion and separation metrics for a fitted clustering."""

    inertia: float
    silhouette: float | None


def _silhouette_or_default(silhouette: float | None) -> float:
    return SINGLE_CLUSTER_SCORE if silhouette is None else silhouette


def _run_jobs_on_sample(
    spark: SparkSession,
    sample: Broadcast,
    jobs: Sequence[tuple],
    job_fn: Callable,
    time_limit: float | None = None,
) -> dict[tuple, Any]:
    """Map each job to ``job_fn(points, *job)``, or to None if it would start after ``time_limit`` seconds."""
    deadline = math.inf if time_limit is None else time.time() + time_limit
    results = run_trials(
        spark,
        jobs,
        lambda job: job_fn(sample.value, *job) if time.time() < deadline else None,
    )
    return dict(zip(jobs, results))


def rows_per_tree(max_samples: str, sample_rows: int) -> int:
    """Convert ``max_samples`` to a row count. Fractions are relative to the search sample."""
    if max_samples == "auto":
        return min(isolation_forest.ROWS_PER_TREE, sample_rows)
    return max(1, int(float(max_samples) * sample_rows))


def _sample_forest_parameters(count: int, rng: np.random.Generator) -> list[Parameters]:
    settings: dict[tuple, None] = {}
    while len(settings) < count:
        max_samples = TREE_SAMPLES[
            len(settings) // TREE_COUNTS_PER_KIND % len(TREE_SAMPLES)
        ]
        max_features = round(float(rng.uniform(*FEATURE_FRACTIONS)), 4)
        for num_trees in sorted(
            rng.choice(TREE_COUNTS, TREE_COUNTS_PER_KIND, replace=False).tolist()
        ):
            settings[num_trees, max_samples, max_features] = None
    return [
        dict(zip(("n_estimators", "max_samples", "max_features"), trial))
        for trial in list(settings)[:count]
    ]


def search_forest(
    matrix: Matrix,
    trials: int = NUM_TRIALS,
    seed: int = SEED,
    time_limit: float | None = None,
) -> SearchResult:
    """Tune the isolation forest, scoring trials by the silhouette of the sample split at the median anomaly score.

    Trials that differ only in tree count reuse the same trees, which are fitted in batches of 50.
    """
    sample = matrix.sample(SAMPLE_ROWS, seed)
    param_sets = _sample_forest_parameters(trials, np.random.default_rng(seed))

    def get_tree_batches(trial: Parameters) -> list[tuple]:
        return [
            (i, trial["max_samples"], trial["max_features"])
            for i in range(trial["n_estimators"] // TREE_STEP)
        ]

    def compute_path_lengths(
        points: np.ndarray, batch_index: int, max_samples: str, max_features: float
    ) -> np.ndarray:
        tree_rows = rows_per_tree(max_samples, len(points))
        rng = np.random.default_rng([seed, batch_index, tree_rows])
        trees = isolation_forest.grow_trees(
            points, TREE_STEP, tree_rows, max_features, rng
        )
        return isolation_forest.path_lengths(points, trees, tree_rows)

    tree_batches = sorted(
        {batch for trial in param_sets for batch in get_tree_batches(trial)}
    )
    lengths_by_batch = _run_jobs_on_sample(
        matrix.spark, sample, tree_batches, compute_path_lengths, time_limit
    )

    def split_at_median(trial: Parameters) -> np.ndarray | None:
        partials = [lengths_by_batch[batch] for batch in get_tree_batches(trial)]
        return (
            None
            if any(lengths is None for lengths in partials)
            else sum(partials) < np.median(sum(partials))
        )

    def score_split(split: np.ndarray | None) -> float | None:
        return (
            None
            if split is None
            else _silhouette_or_default(squared_silhouette(sample.value, split))
        )

    return SearchResult(
        len(sample.value),
        param_sets,
        "silhouette",
        run_trials(matrix.spark, list(map(split_at_median, param_sets)), score_split),
    )


def _run_kmeans_trials(
    matrix: Matrix,
    trials: Sequence[Parameters],
    seed: int,
    time_limit: float | None = None,
) -> list[ClusteringMetrics | None]:
    """Return the inertia and silhouette of each trial's best start on the sample. Each start is a separate job."""

    def get_starts(trial: Parameters) -> list[tuple]:
        return [
            (trial["n_clusters"], trial["max_iter"], start_index)
            for start_index in range(trial["n_init"])
        ]

    def run_start(
        points: np.ndarray, k: int, max_iterations: int, start_index: int
    ) -> tuple[float, float | None]:
        centres, inertia = kmeans.fit_single_start(
            points, np.ones(len(points)), k, max_iterations, seed, start_index
        )
        return inertia, squared_silhouette(points, kmeans.nearest(points, centres))

    jobs = list(dict.fromkeys(start for trial in trials for start in get_starts(trial)))
    results_by_start = _run_jobs_on_sample(
        matrix.spark, matrix.sample(SAMPLE_ROWS, seed), jobs, run_start, time_limit
    )
    per_trial = (
        [results_by_start[start] for start in get_starts(trial)] for trial in trials
    )
    return [
        None if None in results else ClusteringMetrics(*min(results, key=itemgetter(0)))
        for results in per_trial
    ]


def search_kmeans(
    matrix: Matrix,
    trials: int = NUM_TRIALS,
    seed: int = SEED,
    time_limit: float | None = None,
    k_min: int = 2,
    k_max: int = 20,
) -> SearchResult:
    """Tune k-means by silhouette score. Every k is tried once before any is repeated."""
    rng = np.random.default_rng(seed)
    grid_by_k = {
        k: rng.permutation(list(product(START_COUNTS, ITERATION_LIMITS))).tolist()
        for k in range(k_min, k_max + 1)
    }
    trial_order = product(
        range(len(grid_by_k[k_min])), rng.permutation(list(grid_by_k)).tolist()
    )
    param_sets = [
        dict(zip(("n_clusters", "n_init", "max_iter"), (k, *grid_by_k[k][i])))
        for i, k in trial_order
    ][:trials]
    results = _run_kmeans_trials(matrix, param_sets, seed, time_limit)
    scores = [
        None if metrics is None else _silhouette_or_default(metrics.silhouette)
        for metrics in results
    ]
    return SearchResult(
        len(matrix.sample(SAMPLE_ROWS, seed).value), param_sets, "silhouette", scores
    )


@dataclass(frozen=True)
class KSelectionResult:
    """Inertia and silhouette on the sample for each k."""

    sample_rows: int
    outcomes: dict[int, ClusteringMetrics]

    @property
    def chosen(self) -> int:
        """The k with the highest silhouette. Ties go to the smallest k."""
        return max(
            self.outcomes,
            key=lambda k: _silhouette_or_default(self.outcomes[k].silhouette),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (k, self.sample_rows, *metrics, k == self.chosen)
            for k, metrics in self.outcomes.items()
        ]
        return create_small_dataframe(
            spark,
            rows,
            "k int, sample_rows bigint, inertia double, silhouette double, chosen boolean",
        )


def select_k(
    matrix: Matrix, k_min: int = 2, k_max: int = 10, seed: int = SEED
) -> KSelectionResult:
    """Evaluate each k in the range on the sample, using the default number of starts."""
    k_values = range(k_min, k_max + 1)
    trials = [
        {
            "n_clusters": k,
            "n_init": kmeans.NUM_STARTS,
            "max_iter": kmeans.MAX_ITERATIONS,
        }
        for k in k_values
    ]
    return KSelectionResult(
        len(matrix.sample(SAMPLE_ROWS, seed).value),
        dict(zip(k_values, _run_kmeans_trials(matrix, trials, seed))),
    )


def fit_best_clustering(
    matrix: Matrix, k_min: int = 2, k_max: int = 10, seed: int = SEED
) -> kmeans.KMeans:
    """Fit and score each k on all rows and return the model with the best silhouette. Ties go to the smallest k."""
    clusterings = kmeans.fit_clusterings(matrix, range(k_min, k_max + 1), seed=seed)
    scores = [
        _silhouette_or_default(silhouette)
        for silhouette in squared_silhouettes(matrix, clusterings)
    ]
    return kmeans.KMeans(clusterings[np.argmax(np.round(scores, 9))].centres)


def _sample_autoencoder_parameters(
    num_features: int, rng: np.random.Generator
) -> Parameters:
    return {
        **{
            layer: max(min_width, int(num_features * rng.uniform(low, high)))
            for layer, (low, high, min_width) in LAYER_WIDTHS.items()
        },
        "learning_rate": round(float(np.exp(rng.uniform(*np.log(LEARNING_RATES)))), 8),
        "batch_size": int(rng.choice(BATCH_SIZES)),
        "dropout": round(float(rng.uniform(*DROPOUTS)), 6),
        "epochs": int(rng.choice(EPOCH_LIMITS)),
    }


def search_autoencoder(
    matrix: Matrix,
    trials: int = NUM_TRIALS,
    seed: int = SEED,
    time_limit: float | None = None,
) -> SearchResult:
    """Tune layer widths and training settings by the final reconstruction error on the sample."""
    sample = matrix.sample(AUTOENCODER_SAMPLE_ROWS, seed)
    rng = np.random.default_rng(seed)
    param_sets = [
        _sample_autoencoder_parameters(matrix.width, rng) for _ in range(trials)
    ]

    def run_trial(points: np.ndarray, index: int) -> float | None:
        loss = trial_error(
            points,
            AutoencoderSettings(**param_sets[index], patience=SEARCH_PATIENCE),
            seed,
        )
        return loss if math.isfinite(loss) else None

    longest_first = sorted(
        range(trials),
        key=lambda index: param_sets[index]["batch_size"] / param_sets[index]["epochs"],
    )
    losses = _run_jobs_on_sample(
        matrix.spark,
        sample,
        [(index,) for index in longest_first],
        run_trial,
        time_limit,
    )
    return SearchResult(
        len(sample.value),
        param_sets,
        "loss",
        [losses[(index,)] for index in range(trials)],
    )


SEARCHES = {
    "isolation_forest": search_forest,
    "kmeans": search_kmeans,
    "autoencoder": search_autoencoder,
}
