"""Dense autoencoder for anomaly detection: flows with a high reconstruction error differ from most traffic."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, SparkSession

from wiresift.models.matrix import (
    Matrix,
    as_points,
    batched_feature_column,
    stable_product,
)
from wiresift.models.training import (
    Block,
    Epoch,
    OptimizerState,
    adam_pass,
    flatten,
    initial_state,
    sharded_epochs,
    unflatten,
)
from wiresift.operators.sampling import SEED
from wiresift.storage import read_arrays, write_arrays

# The learning rate is halved when the best loss has not improved for more than this many epochs.
PLATEAU_EPOCHS = 5


@dataclass(frozen=True)
class AutoencoderSettings:
    """Autoencoder hyperparameters. Layer widths default to 1/2, 1/4 and 1/8 of the feature count."""

    hidden1: int | None = None
    hidden2: int | None = None
    latent: int | None = None
    learning_rate: float = 0.001
    batch_size: int = 256
    dropout: float = 0.1
    epochs: int = 50
    patience: int = 10

    def widths(self, features: int) -> tuple[int, ...]:
        configured = (self.hidden1, self.hidden2, self.latent)
        encoder = [
            features,
            *(
                width or max(1, features // divisor)
                for width, divisor in zip(configured, (2, 4, 8))
            ),
        ]
        return (*encoder, *encoder[-2::-1])


def _unpack_layers(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Split the flat weight vector into one matrix per layer, with the bias as the last row."""
    return unflatten(
        weights, [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(widths)]
    )


def _initial_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Initialize small random weights, with a positive bias to avoid starting with dead ReLUs in the narrow layers."""
    rng = np.random.default_rng(seed)
    return flatten(
        np.vstack(
            [
                rng.normal(0, math.sqrt(1 / fan_in), (fan_in, fan_out)),
                np.full(fan_out, 0.1),
            ]
        )
        for fan_in, fan_out in pairwise(widths)
    )


def reconstruction_gradient(
    widths: Sequence[int],
    dropout: float,
    weights: np.ndarray,
    batch: Block,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Return a batch's mean squared error and its gradient. Dropout applies to all hidden layers but the bottleneck."""
    *hidden_layers, output_layer = layers = _unpack_layers(weights, widths)
    activations, masks = [batch[0]], []
    for layer_idx, layer in enumerate(hidden_layers):
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        mask = pre_activation > 0
        if dropout and layer_idx != len(hidden_layers) // 2:
            mask = (
                mask & (rng.random(pre_activation.shape, np.float32) >= dropout)
            ) * np.float32(1 / (1 - dropout))
        masks.append(mask)
        activations.append(pre_activation * mask)
    error = activations[-1] @ output_layer[:-1] + output_layer[-1] - batch[0]
    delta, gradients = error * (2 / error.size), []
    for layer in reversed(layers):
        gradients += [delta.sum(axis=0), activations.pop().T @ delta]
        if masks:
            delta = (delta @ layer[:-1].T) * masks.pop()
    return float(np.vdot(error, error)) / error.size, flatten(reversed(gradients))


def _reconstruction_errors(
    points: np.ndarray,
    weights: np.ndarray,
    widths: Sequence[int],
    product: Callable = stable_product,
) -> np.ndarray:
    *hidden_layers, output_layer = _unpack_layers(weights.astype(np.float64), widths)
    activation = points
    for layer in hidden_layers:
        activation = (product(activation, layer[:-1]) + layer[-1]).clip(min=0)
    return np.ascontiguousarray(
        (product(activation, output_layer[:-1]) + output_layer[-1] - points) ** 2
    ).mean(axis=1)


def _train(
    run_epoch: Epoch, widths: Sequence[int], settings: AutoencoderSettings, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train until early stopping or the epoch limit. Return the weights and each epoch's loss and learning rate."""
    state = initial_state(_initial_weights(widths, seed))
    history = []
    learning_rate = settings.learning_rate
    best_loss = math.inf
    stale_epochs = 0
    while len(history) < settings.epochs and stale_epochs < settings.patience:
        state, loss = run_epoch(state, len(history), learning_rate)
        history.append((loss, learning_rate))
        best_loss, stale_epochs = (
            (loss, 0) if loss < best_loss else (best_loss, stale_epochs + 1)
        )
        if stale_epochs and stale_epochs % (PLATEAU_EPOCHS + 1) == 0:
            learning_rate /= 2
    return state[0][0], np.array(history)


def trial_error(points: np.ndarray, settings: AutoencoderSettings, seed: int) -> float:
    """Train on a sample and return its mean reconstruction error, for hyperparameter tuning."""
    widths = settings.widths(points.shape[1])
    block = [points.astype(np.float32)]
    gradient_fn = partial(reconstruction_gradient, widths, settings.dropout)
    rng = np.random.default_rng(seed)

    def run_epoch(
        state: OptimizerState, epoch: int, learning_rate: float
    ) -> tuple[OptimizerState, float]:
        state, total_loss, num_rows = adam_pass(
            gradient_fn, state, [block], learning_rate, settings.batch_size, rng
        )
        return state, total_loss / num_rows

    return float(
        _reconstruction_errors(
            points, _train(run_epoch, widths, settings, seed)[0], widths, np.matmul
        ).mean()
    )


@dataclass(frozen=True)
class Autoencoder:
    """A fitted autoencoder. ``history`` has one row per epoch with its mean training loss and learning rate."""

    widths: tuple[int, ...]
    weights: np.ndarray
    history: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: Matrix,
        settings: AutoencoderSettings = AutoencoderSettings(),
        seed: int = SEED,
        num_shards: int | None = None,
    ) -> "Autoencoder":
        matrix.require_content()
        widths = settings.widths(matrix.width)
        with sharded_epochs(
            matrix.frame.selectExpr(
                matrix.key, "cast(features AS array<float>) AS features"
            ),
            matrix.key,
            matrix.rows,
            lambda batch: [as_points(batch["features"])],
            partial(reconstruction_gradient, widths, settings.dropout),
            settings.batch_size,
            seed,
            num_shards,
        ) as run_epoch:
            return cls(widths, *_train(run_epoch, widths, settings, seed))

    def reconstruction_error(self) -> Column:
        """Return the mean squared reconstruction error of ``features``, with dropout disabled."""
        return batched_feature_column(
            partial(_reconstruction_errors, weights=self.weights, widths=self.widths)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(
            spark,
            path,
            widths=np.array(self.widths),
            weights=self.weights,
            history=self.history,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Autoencoder":
        saved = read_arrays(spark, path)
        return cls(tuple(saved["widths"].tolist()), saved["weights"], saved["history"])
