"""Isolation forest (Liu, Ting and Zhou, 2008).

Fitting scans the matrix once. Trees are assigned to tasks in groups (the ``grove`` column), and each group samples
enough rows, by hashing the row keys, to give every tree its own subsample. Only the sampled rows are shuffled, and
their count depends only on the parameters. Scoring is a projection that uses the broadcast node arrays.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import literal
from wiresift.models.matrix import Matrix, as_points, batched_feature_column
from wiresift.operators.partials import summarize_partitions
from wiresift.operators.sampling import SEED, oversampling_rate, uniform_by_key
from wiresift.session import create_small_dataframe
from wiresift.storage import read_arrays, write_arrays

NUM_TREES = 200
ROWS_PER_TREE = 256

# Maximum number of trees per task. A task builds fewer if their samples would exceed GROVE_BYTES of memory.
TREES_PER_GROUP = 25
GROVE_BYTES = 128 << 20

# The forest is broadcast, so settings that could make it exceed this size are rejected.
MAX_FOREST_BYTES = 2 << 30
NODE_BYTES = 32

# The score of a row whose mean path length equals the expected path length.
NEUTRAL_SCORE = -0.5

# Number of (row, tree) pairs processed per batch; small enough to fit in the CPU cache.
WORKING_SET_SIZE = 1 << 16

# The root index of each tree, then per node: feature, threshold, left child (the right child is left + 1) and path
# length. A leaf has an infinite threshold and is its own left child, so extra traversal steps are no-ops.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
NODE_ARRAYS = ("roots", "feature", "threshold", "left", "path_length")


def expected_path_length(sizes: np.ndarray | int) -> np.ndarray:
    """Return the mean path length of an unsuccessful search in a random binary search tree of each given size."""
    n_minus_one = np.maximum(np.asarray(sizes, float) - 1, 1)
    depth = 2 * (np.log(n_minus_one) + np.euler_gamma) - 2 * n_minus_one / (
        n_minus_one + 1
    )
    return np.where(sizes > 2, depth, sizes == 2).astype(np.float32)


def depth_limit(tree_rows: int) -> int:
    """Return the depth of a balanced tree. Anomalies are isolated well before this depth."""
    return math.ceil(math.log2(max(tree_rows, 2)))


def join_nodes(first: Nodes, second: Nodes) -> Nodes:
    """Concatenate two sets of trees, offsetting the node indices of the second."""
    roots, feature, threshold, left, path_length = second
    shifted = (
        roots + len(first[1]),
        feature,
        threshold,
        left + len(first[1]),
        path_length,
    )
    return tuple(np.concatenate(pair) for pair in zip(first, shifted))


def _grow_tree(
    by_feature: np.ndarray, rows: np.ndarray, feature_share: float, rng: Random
) -> Nodes:
    """Build a tree breadth-first with random splits. A feature found constant at a node is skipped in its subtree."""
    nodes = []
    sampled_features = sorted(
        rng.sample(range(len(by_feature)), max(1, int(feature_share * len(by_feature))))
    )
    queue = deque([(np.sort(rows), sampled_features, 0)])
    max_depth = depth_limit(len(rows))
    while queue:
        rows, features, depth = queue.popleft()
        split = 0, math.inf, len(nodes)
        while features and len(rows) > 1 and depth < max_depth:
            feature = rng.choice(features)
            values = by_feature[feature].take(rows)
            low = values.item(values.argmin())
            high = values.item(values.argmax())
            if low < high:
                threshold = min(rng.uniform(low, high), math.nextafter(high, low))
                split = (feature, threshold, len(nodes) + len(queue) + 1)
                left_mask = values <= threshold
                queue += [
                    (rows.compress(mask), features, depth + 1)
                    for mask in (left_mask, ~left_mask)
                ]
                break
            features = [other for other in features if other != feature]
        nodes.append((*split, depth, len(rows)))
    feature, threshold, left, depth, size = map(np.array, zip(*nodes))
    return np.array([0]), feature, threshold, left, depth + expected_path_length(size)


def grow_trees(
    points: np.ndarray,
    trees: int,
    tree_rows: int,
    feature_share: float,
    rng: np.random.Generator,
) -> Nodes:
    """Grow trees, each on its own subsample of the rows and features of ``points``."""
    by_feature = np.ascontiguousarray(points.T)
    split_rng = Random(rng.bytes(8))
    subsamples = (
        rng.choice(len(points), tree_rows, replace=False) for _ in range(trees)
    )
    return reduce(
        join_nodes,
        (_grow_tree(by_feature, rows, feature_share, split_rng) for rows in subsamples),
    )


def path_lengths(points: np.ndarray, nodes: Nodes, tree_rows: int) -> np.ndarray:
    """Return each point's path length, summed over all trees."""
    roots, feature, threshold, left, path_length = nodes
    sums = []
    batch_size = max(1, WORKING_SET_SIZE // len(roots))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        flat_values = batch.ravel()
        row_starts = np.arange(len(batch))[:, None] * batch.shape[1]
        node = np.broadcast_to(roots, (len(batch), len(roots)))
        for _ in range(depth_limit(tree_rows)):
            node = left.take(node) + (
                flat_values.take(row_starts + feature.take(node)) > threshold.take(node)
            )
        sums.append(path_length.take(node).sum(axis=1))
    return np.concatenate(sums)


def _require_broadcastable(num_nodes: int) -> None:
    if num_nodes * NODE_BYTES > MAX_FOREST_BYTES:
        raise InputError(
            f"A forest of up to {num_nodes} nodes is too large; use fewer trees or fewer rows per tree."
        )


def sample_pool_indices(
    rows: int, pool_size: int, trees: int, tree_rows: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-tree indices into a uniform sample pool, distributed as if each tree sampled from all ``rows``.

    Each tree samples indices below ``rows``, and each distinct index is then mapped to a distinct random pool row.
    The overlap between trees therefore has the same distribution as when sampling from the full matrix.
    """
    row_indices = np.array(
        [rng.choice(rows, tree_rows, replace=False) for _ in range(trees)]
    )
    distinct, inverse_idx = np.unique(row_indices, return_inverse=True)
    return rng.choice(pool_size, len(distinct), replace=False)[inverse_idx]


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest, holding the trees as flat node arrays and the sample size per tree."""

    nodes: Nodes
    tree_rows: int
    _shared: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def fit(
        cls,
        matrix: Matrix,
        trees: int = NUM_TREES,
        tree_rows: int = ROWS_PER_TREE,
        feature_share: float = 1.0,
        seed: int = SEED,
    ) -> "IsolationForest":
        """Fit each tree on a uniform sample of all rows. The result is deterministic for the same rows and seed."""
        matrix.require_content()
        key, rows, tree_rows = matrix.key, matrix.rows, min(tree_rows, matrix.rows)
        _require_broadcastable(trees * (2 * tree_rows - 1))
        num_groups = math.ceil(
            trees
            / np.clip(GROVE_BYTES // (8 * matrix.width * tree_rows), 1, TREES_PER_GROUP)
        )
        sample_rate = oversampling_rate(math.ceil(trees / num_groups) * tree_rows, rows)
        replicated_df = matrix.frame.selectExpr(
            key, "features", f"explode({literal(range(num_groups))}) AS grove"
        )
        sampled_df = replicated_df.filter(
            f"{uniform_by_key(f'{key}, grove', seed, 'grove')} < {literal(sample_rate)}"
        )

        def fit_tree_group(batches: Iterator[pa.RecordBatch]) -> Iterator[Nodes]:
            pool = pa.Table.from_batches(batches).sort_by(key)
            group_id = pool["grove"][0].as_py()
            by_feature = np.ascontiguousarray(as_points(pool["features"]).T)
            rng = np.random.default_rng([seed, group_id])
            for row_indices in sample_pool_indices(
                rows, len(pool), len(range(group_id, trees, num_groups)), tree_rows, rng
            ):
                yield _grow_tree(
                    by_feature, row_indices, feature_share, Random(rng.bytes(8))
                )

        nodes = summarize_partitions(
            sampled_df.repartitionById(num_groups, "grove"),
            fit_tree_group,
            join_nodes,
            num_groups,
        )
        return cls(nodes, tree_rows)

    def score(self, spark: SparkSession) -> Column:
        """Return the negated standard isolation score of ``features``, in [-1, 0). Lower is more anomalous."""
        sc = spark.sparkContext
        if sc.applicationId not in self._shared:
            _require_broadcastable(len(self.nodes[1]))
            self._shared[sc.applicationId] = sc.broadcast(self.nodes)
        broadcast_nodes = self._shared[sc.applicationId]
        tree_rows = self.tree_rows
        normalizer = len(self.nodes[0]) * float(expected_path_length(tree_rows))

        def score_batch(points: np.ndarray) -> np.ndarray:
            if not normalizer:
                return np.full(len(points), NEUTRAL_SCORE)
            return -np.exp2(
                -path_lengths(points, broadcast_nodes.value, tree_rows) / normalizer
            )

        return batched_feature_column(score_batch)

    def importances(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return each feature's split count, its fraction of all splits, and its rank by split count."""
        _, feature, threshold, _, _ = self.nodes
        split_counts = np.bincount(
            feature[np.isfinite(threshold)], minlength=len(names)
        ).tolist()
        ranking = sorted(
            zip(names, split_counts), key=lambda entry: (-entry[1], entry[0])
        )
        rows = [
            (name, count, count / (sum(split_counts) or 1), rank)
            for rank, (name, count) in enumerate(ranking, 1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, splits bigint, importance double, place int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(
            spark,
            path,
            tree_rows=np.array(self.tree_rows),
            **dict(zip(NODE_ARRAYS, self.nodes)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        saved = read_arrays(spark, path)
        return cls(tuple(saved[name] for name in NODE_ARRAYS), int(saved["tree_rows"]))
