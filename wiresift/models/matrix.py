"""The keyed feature matrix used to fit unsupervised models, with helpers for processing it in NumPy on executors."""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wiresift.errors import InputError
from wiresift.operators.sampling import SEED, sample_rows
from wiresift.storage import materialize_with_metrics

MAX_SAMPLE_BYTES = 1 << 30


@dataclass(frozen=True)
class Matrix:
    """A materialized DataFrame with a unique ``key`` and a ``features`` array of ``width`` finite doubles."""

    frame: DataFrame
    key: str
    rows: int
    width: int
    _samples: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Matrix":
        materialized_df, shape = materialize_with_metrics(
            df, rows="count(*)", width="coalesce(max(size(features)), 0)"
        )
        return cls(materialized_df, key, shape["rows"], shape["width"])

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    def require_content(self) -> None:
        if not self.rows or not self.width:
            raise InputError(
                f"There is nothing to fit: the matrix has {self.rows} rows and {self.width} features."
            )

    def sample(self, size: int, seed: int = SEED) -> Broadcast:
        """Broadcast a uniform sample of ``size`` rows (or all rows, if there are fewer) as a NumPy array."""
        self.require_content()
        size = min(size, self.rows)
        if 8 * size * self.width > MAX_SAMPLE_BYTES:
            raise InputError(
                f"{size} rows of {self.width} features are too many to share; reduce the matrix first."
            )
        if (size, seed) not in self._samples:
            sample_table = (
                sample_rows(self.frame, self.key, size, self.rows, seed)
                .select("features")
                .toArrow()
            )
            self._samples[size, seed] = self.spark.sparkContext.broadcast(
                as_points(sample_table["features"])
            )
        return self._samples[size, seed]


def as_points(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D NumPy array."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def batched_feature_column(
    batch_fn: Callable[[np.ndarray], np.ndarray],
    return_type: str = "double",
    features_col: str = "features",
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. Use 'double' for one value per row and 'array<double>' for several."""

    def apply(batch: pa.Array) -> pa.Array:
        values = np.asarray(batch_fn(as_points(batch)), np.float64)
        if values.ndim == 1:
            return pa.array(values)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )

    return arrow_udf(apply, return_type)(features_col)


def stable_product(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply matrices so that identical rows give bitwise-identical results at any position in a batch.

    BLAS does not guarantee this, and predictions compare scores against a percentile of those same scores.
    """
    product = np.zeros((weights.shape[1], len(points)))
    for feature, row in zip(np.ascontiguousarray(points.T), weights):
        product += row[:, None] * feature
    return product.T
