"""A small convolutional network that classifies packets as attack or benign from their fixed-length payload.

The network consists of a byte embedding, a 1D convolution and global max pooling, followed by a dense layer
and a sigmoid output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wiresift.errors import InputError
from wiresift.functions.flow_features import FIXED_PAYLOAD_BYTES
from wiresift.models.training import (
    Block,
    flatten,
    initial_state,
    sharded_epochs,
    unflatten,
)
from wiresift.operators.sampling import SEED
from wiresift.storage import materialize_with_metrics, read_arrays, write_arrays

EMBEDDING, KERNEL, FILTERS, HIDDEN = 4, 5, 32, 32
WEIGHT_SHAPES = [
    (256, EMBEDDING),
    (KERNEL * EMBEDDING, FILTERS),
    (FILTERS,),
    (FILTERS, HIDDEN),
    (HIDDEN,),
    (HIDDEN, 1),
    (1,),
]
SCORING_BATCH_SIZE = 128


def _to_byte_matrix(payloads: np.ndarray) -> np.ndarray:
    """Pad or truncate payloads to the fixed length, omitting padding past one kernel, which cannot affect max pooling."""
    length = min(max(map(len, payloads)) + KERNEL, FIXED_PAYLOAD_BYTES)
    padded = b"".join(payload[:length].ljust(length, b"\0") for payload in payloads)
    return np.frombuffer(padded, np.uint8).reshape(len(payloads), length)


def _max_activation_windows(
    payloads: np.ndarray, embedding: np.ndarray, filters: np.ndarray
) -> np.ndarray:
    """Return the byte window with the highest activation per payload and filter. Duplicate payloads are scanned once."""
    distinct, inverse_idx = np.unique(payloads, return_inverse=True)
    windows = sliding_window_view(_to_byte_matrix(distinct), KERNEL, axis=1)
    activations = filters.T @ embedding.take(windows, axis=0).reshape(
        *windows.shape[:2], -1
    ).swapaxes(1, 2)
    return windows[np.arange(len(distinct))[:, None], activations.argmax(axis=2)][
        inverse_idx
    ]


def _forward(weights: np.ndarray, payloads: np.ndarray) -> tuple[np.ndarray, ...]:
    embedding, filters, filter_bias, dense, dense_bias, output, output_bias = unflatten(
        weights, WEIGHT_SHAPES
    )
    windows = _max_activation_windows(payloads, embedding, filters)
    embedded = embedding[windows].reshape(len(payloads), FILTERS, -1)
    pooled = ((embedded * filters.T).sum(axis=2) + filter_bias).clip(min=0)
    hidden = (pooled @ dense + dense_bias).clip(min=0)
    return windows, embedded, pooled, hidden, (hidden @ output + output_bias)[:, 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def cross_entropy_gradient(
    weights: np.ndarray, batch: Block, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient for a batch of payloads and 0/1 labels."""
    payloads, labels = batch
    embedding, filters, _, dense, _, output, _ = unflatten(weights, WEIGHT_SHAPES)
    windows, embedded, pooled, hidden, logits = _forward(weights, payloads)
    grad_logits = ((_sigmoid(logits) - labels) / len(labels))[:, None]
    grad_hidden = (grad_logits @ output.T) * (hidden > 0)
    grad_pooled = (grad_hidden @ dense.T) * (pooled > 0)
    grad_embedded = (grad_pooled[:, :, None] * filters.T).reshape(-1, EMBEDDING)
    gradients = [
        np.column_stack(
            [
                np.bincount(windows.ravel(), grad, len(embedding))
                for grad in grad_embedded.T
            ]
        ),
        np.einsum("pfi,pf->if", embedded, grad_pooled),
        grad_pooled.sum(axis=0),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
    return float((np.logaddexp(0, logits) - labels * logits).mean()), flatten(gradients)


@dataclass(frozen=True)
class ByteClassifier:
    """A fitted payload classifier, holding the flattened weights and the mean training loss of each epoch."""

    weights: np.ndarray
    losses: np.ndarray

    @classmethod
    def fit(
        cls,
        packets: DataFrame,
        key: str,
        epochs: int = 5,
        batch_size: int = 64,
        learning_rate: float = 0.005,
        seed: int = SEED,
    ) -> "ByteClassifier":
        """Train on the ``payload`` and 0/1 ``binary_label`` of all given packets."""
        train_df, metrics = materialize_with_metrics(
            packets.select(key, "payload", "binary_label"), rows="count(*)"
        )
        if not metrics["rows"]:
            raise InputError("There is no packet with a payload to train on.")
        rng = np.random.default_rng(seed)
        scales = [
            1,
            *(
                math.sqrt(1 / shape[0]) if len(shape) > 1 else 0
                for shape in WEIGHT_SHAPES[1:]
            ),
        ]
        state = initial_state(
            flatten(
                rng.normal(0, scale, shape)
                for scale, shape in zip(scales, WEIGHT_SHAPES)
            )
        )
        losses = []

        def to_block(batch: pa.RecordBatch) -> Block:
            return [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("payload", "binary_label")
            ]

        with sharded_epochs(
            train_df,
            key,
            metrics["rows"],
            to_block,
            cross_entropy_gradient,
            batch_size,
            seed,
        ) as run_epoch:
            for epoch in range(epochs):
                state, loss = run_epoch(state, epoch, learning_rate)
                losses.append(loss)
        return cls(state[0][0], np.array(losses))

    def attack_probability(self) -> Column:
        """Predict the attack probability of a non-null ``payload``. Payloads of similar length are batched together."""
        weights = self.weights.astype(np.float64)

        def score(payloads: pa.Array) -> pa.Array:
            encoded = payloads.dictionary_encode()
            distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
            length_order = np.argsort([len(payload) for payload in distinct])
            logits = np.zeros(len(distinct))
            for start in range(0, len(distinct), SCORING_BATCH_SIZE):
                batch_indices = length_order[start : start + SCORING_BATCH_SIZE]
                logits[batch_indices] = _forward(weights, distinct[batch_indices])[-1]
            return pa.array(_sigmoid(logits).round(9)[encoded.indices.to_numpy()])

        return arrow_udf(score, "double")("payload")

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(spark, path, weights=self.weights, losses=self.losses)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteClassifier":
        return cls(**read_arrays(spark, path))
