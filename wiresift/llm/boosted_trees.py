"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from wiresift.storage import read_arrays, write_arrays

ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``min_hessian`` is the minimum Hessian sum required in each child of a split."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 5.0
    min_hessian: float = 0.5


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability. Each batch traverses all trees at once, level by level."""
        trees = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        margins = np.empty(len(samples))
        for start in range(0, len(samples), ROWS_PER_BATCH):
            batch = samples[start : start + ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), len(trees)), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                values = np.take_along_axis(batch, self.features[trees, nodes], axis=1)
                nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
            margins[start : start + ROWS_PER_BATCH] = self.leaves[
                trees, nodes - num_internal_nodes
            ].sum(axis=1)
        return _sigmoid(self.prior + margins)

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlatTrees":
        return cls(**read_arrays(spark, path))


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left-child bin, given (node, feature, bin) histograms."""
    left_g = gradients.cumsum(axis=2)
    left_h = hessians.cumsum(axis=2)
    total_g = left_g[..., -1:]
    total_h = left_h[..., -1:]
    right_g = total_g - left_g
    right_h = total_h - left_h
    gains = (
        left_g**2 / (left_h + config.l2)
        + right_g**2 / (right_h + config.l2)
        - total_g**2 / (total_h + config.l2)
    )
    gains = np.where(
        np.minimum(left_h, right_h) >= config.min_hessian, gains, 0
    ).reshape(len(gains), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, config.bins - 1)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of equal-frequency bins, each midway between a quantile and the next distinct value."""
    distinct = np.append(np.unique(values), np.inf)
    if len(distinct) == 1:
        return np.full(num_bins, np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> FlatTrees:
    """Fit trees by Newton boosting on logistic loss. Labels are in [0, 1]; with no samples, the model predicts 0.5."""
    num_features = samples.shape[1]
    bin_edges = np.array(
        [_quantile_bin_edges(values, config.bins) for values in samples.T]
    )
    binned = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    flat_bins = binned + np.arange(num_features) * config.bins
    row_indices = np.arange(len(samples))

    prior = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    features = np.zeros((config.trees, 2**config.depth - 1), np.intp)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((config.trees, 2**config.depth))
    margins = np.full(len(samples), prior)
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        hist_weights = [
            np.repeat(weights, num_features) for weights in (gradients, hessians)
        ]
        nodes = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(config.depth):
            shape = (num_nodes, num_features, config.bins)
            hist_indices = (
                flat_bins + nodes[:, None] * (num_features * config.bins)
            ).ravel()
            histograms = [
                np.bincount(hist_indices, weights, np.prod(shape)).reshape(shape)
                for weights in hist_weights
            ]
            split_features, split_bins = _find_best_splits(*histograms, config)
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[row_indices, split_features[nodes]] > split_bins[nodes]
            )
        leaf_g, leaf_h = (
            np.bincount(nodes, weights, leaves.shape[1])
            for weights in (gradients, hessians)
        )
        leaves[tree] = -config.learning_rate * leaf_g / (leaf_h + config.l2)
        margins += leaves[tree, nodes]
    return FlatTrees(features, thresholds, leaves, np.array(prior))
