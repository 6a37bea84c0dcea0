"""Correlations and principal components, derived from a single-pass covariance of the feature matrix."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wiresift.models.matrix import as_points, batched_feature_column, stable_product
from wiresift.operators.partials import summarize_partitions
from wiresift.session import create_small_dataframe

VARIANCE_TO_KEEP = 0.95


def _batch_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        points = as_points(batch["features"])
        # Subtract the first row so that the scatter of a constant feature is exactly 0.
        shifted = points - points[0]
        centred = shifted - shifted.mean(axis=0)
        yield len(points), points[0] + shifted.mean(axis=0), centred.T @ centred


def _merge_scatter(first: tuple, second: tuple) -> tuple:
    """Merge two (count, mean, scatter) aggregates using the pairwise update of Chan, Golub and LeVeque."""
    (count, mean, scatter), (other_count, other_mean, other_scatter) = first, second
    total = count + other_count
    delta = other_mean - mean
    return (
        total,
        mean + delta * (other_count / total),
        scatter
        + other_scatter
        + np.outer(delta, delta) * (count * other_count / total),
    )


def mean_and_scatter(
    frame: DataFrame, width_if_empty: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean of ``features`` and the scatter matrix (the sum of outer products of the centred rows)."""
    summary = summarize_partitions(
        frame.select("features"), _batch_scatter, _merge_scatter
    )
    return (
        summary[1:]
        if summary
        else (np.zeros(width_if_empty), np.zeros((width_if_empty, width_if_empty)))
    )


def correlations(frame: DataFrame, width: int) -> DataFrame:
    """Return lower-triangle Pearson correlations of the first ``width`` features, with null for constant features."""
    _, scatter = mean_and_scatter(frame, width)
    norms = np.sqrt(np.diag(scatter))
    rows = [
        (
            a + 1,
            b + 1,
            (
                round(float(scatter[a, b] / norms[a] / norms[b]), 8)
                if norms[a] and norms[b]
                else None
            ),
        )
        for a in range(width)
        for b in range(a + 1)
    ]
    return create_small_dataframe(
        frame.sparkSession, rows, "feature_a int, feature_b int, correlation double"
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal axes (columns, by descending variance) and explained variance ratios; empty if total variance is 0."""

    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, frame: DataFrame) -> "PrincipalComponents":
        mean, scatter = mean_and_scatter(frame)
        width = len(mean)
        if not scatter.trace():
            return cls(mean, np.zeros((width, 0)), np.zeros(0))
        variances, axes = np.linalg.eigh(scatter)
        variances = variances[::-1].clip(min=0)
        axes = axes[:, ::-1]
        # Eigenvector signs are arbitrary, so make the largest-magnitude entry of each axis positive.
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(width)])
        return cls(mean, axes * signs, variances / variances.sum())

    def needed_for(self, target_variance: float = VARIANCE_TO_KEEP) -> int:
        """Return the minimum number of leading components that explain the given fraction of the variance."""
        return min(
            int(np.searchsorted(self.shares.cumsum(), target_variance)) + 1,
            len(self.shares),
        )

    def coordinates(self, num_components: int) -> Column:
        mean = self.mean
        axes = self.axes[:, :num_components]
        return batched_feature_column(
            lambda points: stable_product(points - mean, axes), "array<double>"
        )

    def explained_variance(
        self, spark: SparkSession, target_variance: float = VARIANCE_TO_KEEP
    ) -> DataFrame:
        rows = [
            (
                component,
                round(float(ratio), 8),
                round(float(cumulative), 8),
                component <= self.needed_for(target_variance),
            )
            for component, (ratio, cumulative) in enumerate(
                zip(self.shares, self.shares.cumsum()), 1
            )
        ]
        return create_small_dataframe(
            spark,
            rows,
            "component int, variance_share double, cumulative_share double, kept boolean",
        )
