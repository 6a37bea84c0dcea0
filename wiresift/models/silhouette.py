"""Silhouette scores that avoid computing all pairwise distances."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.functions.expressions import columns, literal, aliased_columns
from wiresift.models.kmeans import Census, nearest, squared_norms
from wiresift.models.matrix import Matrix, as_points
from wiresift.operators.ordering import top_n_rows
from wiresift.operators.partials import summarize_partitions
from wiresift.operators.sampling import SEED, oversampling_rate, uniform_by_key
from wiresift.session import create_small_dataframe
from wiresift.storage import materialize

ANCHORS_PER_CLUSTER = 2048
CLUSTERS_PER_PASS = 128
MAX_CLUSTERS = 10_000
BATCH_ROWS = 128


def _silhouette_sum(points: np.ndarray, labels: np.ndarray, census: Census) -> float:
    """Sum the silhouette scores, deriving mean squared distances from each cluster's mean and variance."""
    means = census.means
    sizes = census.sizes[labels]
    own_index = (np.arange(len(points)), labels)
    centroid_distances = (
        squared_norms(points)[:, None] - 2 * (points @ means.T) + squared_norms(means)
    )
    distances = np.where(
        census.sizes > 0, centroid_distances.clip(min=0) + census.spreads, np.inf
    )
    within = distances[own_index] * sizes / np.maximum(sizes - 1, 1)
    distances[own_index] = np.inf
    between = distances.min(axis=1)
    scale = np.maximum(within, between)
    is_defined = (scale > 0) & (scale < np.inf) & (sizes > 1)
    return float(((between - within)[is_defined] / scale[is_defined]).sum())


def _mean_silhouette(total: float, census: Census) -> float | None:
    return (
        total / float(census.sizes.sum())
        if np.count_nonzero(census.sizes) > 1
        else None
    )


def squared_silhouette(points: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the exact mean silhouette under squared Euclidean distance, or None for fewer than two clusters."""
    _, first_indices, labels = np.unique(labels, return_index=True, return_inverse=True)
    census = Census.of(
        points[first_indices], Census.figures(points, labels, points[first_indices])
    )
    return _mean_silhouette(_silhouette_sum(points, labels, census), census)


def squared_silhouettes(
    matrix: Matrix, clusterings: Sequence[Census]
) -> list[float | None]:
    """Compute the ``squared_silhouette`` of each clustering in a single scan of the full matrix."""

    def sum_silhouettes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            points = as_points(batch["features"])
            yield tuple(
                _silhouette_sum(points, nearest(points, census.centres), census)
                for census in clusterings
            )

    return list(
        map(
            _mean_silhouette,
            summarize_partitions(matrix.frame.select("features"), sum_silhouettes),
            clusterings,
        )
    )


def _mean_distances(points: np.ndarray, samples: np.ndarray) -> np.ndarray:
    points = points - samples[0]
    samples = samples - samples[0]
    # Append the squared norms so that one matrix product yields all squared distances.
    left = np.column_stack(
        [points, (points**2).sum(axis=1), np.ones(len(points))]
    ).astype(np.float32)
    right = np.vstack(
        [-2 * samples.T, np.ones(len(samples)), (samples**2).sum(axis=1)]
    ).astype(np.float32)
    blocks = (
        left[start : start + BATCH_ROWS] @ right
        for start in range(0, len(points), BATCH_ROWS)
    )
    return np.concatenate(
        [np.sqrt(np.abs(block, out=block), out=block).mean(axis=1) for block in blocks]
    )


def _broadcast_cluster_samples(
    rows: DataFrame, key: str, sizes: dict[int, int], seed: int
) -> Broadcast:
    """Broadcast a sample of up to ``ANCHORS_PER_CLUSTER`` points from each given cluster."""
    rates = literal(
        {
            cluster: oversampling_rate(ANCHORS_PER_CLUSTER, size)
            for cluster, size in sizes.items()
        }
    )
    oversampled = rows.withColumns(
        columns(ticket=uniform_by_key(key, seed, "anchor"))
    ).filter(f"ticket < try_element_at({rates}, kmeans_cluster)")
    sample = (
        top_n_rows(
            oversampled, ["ticket", key], ANCHORS_PER_CLUSTER, per=["kmeans_cluster"]
        )
        .toArrow()
        .sort_by(key)
    )
    labels = sample["kmeans_cluster"].to_numpy()
    points = as_points(sample["features"])
    return rows.sparkSession.sparkContext.broadcast(
        {cluster: points[labels == cluster] for cluster in sizes}
    )


def _update_cluster_distances(
    distances_df: DataFrame, samples: Broadcast, sizes: dict[int, int]
) -> DataFrame:
    """Update each row's ``within`` and ``between`` using its mean distance to each given cluster's sample."""

    def update_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_points(batch["features"])
            labels = batch["kmeans_cluster"].to_numpy()
            within = batch["within"].to_numpy()
            between = batch["between"].to_numpy()
            for cluster, size in sizes.items():
                distances = _mean_distances(points, samples.value[cluster])
                in_cluster = labels == cluster
                within = np.where(
                    in_cluster, distances * size / max(size - 1, 1), within
                )
                between = np.where(in_cluster, between, np.minimum(between, distances))
            yield pa.record_batch(
                [batch["kmeans_cluster"], batch["features"], within, between],
                schema=batch.schema,
            )

    return distances_df.mapInArrow(update_distances, distances_df.schema)


def cluster_silhouettes(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Return the mean Euclidean silhouette per ``kmeans_cluster`` and overall. ``rows`` should be materialized.

    Every row is compared with up to 2,048 sampled rows per cluster, so distances to smaller clusters are exact.
    """
    sizes = dict(rows.groupBy("kmeans_cluster").count().take(MAX_CLUSTERS + 1))
    if len(sizes) > MAX_CLUSTERS:
        raise InputError(f"Silhouettes are computed for up to {MAX_CLUSTERS} clusters.")
    means, overall = dict.fromkeys(sizes), None
    if len(sizes) > 1:
        distances_df = rows.select(
            "kmeans_cluster",
            "features",
            *aliased_columns(within="0D", between="double('inf')"),
        )
        clusters = sorted(sizes)
        for start in range(0, len(clusters), CLUSTERS_PER_PASS):
            pass_sizes = {
                cluster: sizes[cluster]
                for cluster in clusters[start : start + CLUSTERS_PER_PASS]
            }
            samples = _broadcast_cluster_samples(rows, key, pass_sizes, seed)
            distances_df = _update_cluster_distances(distances_df, samples, pass_sizes)
            if start + CLUSTERS_PER_PASS < len(clusters):
                # Materialize this pass so its broadcast can be released before the next one is created.
                distances_df = materialize(distances_df)
                samples.unpersist()
        mean = aliased_columns(
            mean="avg(coalesce(try_divide(`between` - `within`, greatest(`between`, `within`)), 0D))"
        )
        means = {
            cluster: value if sizes[cluster] > 1 else 0.0
            for cluster, value in distances_df.groupBy("kmeans_cluster")
            .agg(*mean)
            .collect()
        }
        overall = sum(means[cluster] * size for cluster, size in sizes.items()) / sum(
            sizes.values()
        )
    schema = (
        "kmeans_cluster int, flows bigint, silhouette double, overall_silhouette double"
    )
    summary = [
        (cluster, size, means[cluster], overall) for cluster, size in sizes.items()
    ]
    return create_small_dataframe(rows.sparkSession, summary, schema)
