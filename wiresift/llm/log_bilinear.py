"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

The embeddings of the two previous symbols are multiplied by position-specific matrices and summed into a predicted
vector. Its dot product with a symbol's target embedding scores how likely that symbol is in this context relative
to its unigram probability (Mnih and Hinton, 2007; Mnih and Teh, 2012). A stream is the concatenated symbols of
complete texts, each terminated by ``END_SYMBOL``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

END_SYMBOL = 1
EMBEDDING_DIM = 16
BATCH_SIZE = 2048
# This many examples share one set of noise samples, so their noise scores reduce to a matrix multiplication.
NOISE_SHARING_SIZE = 64
NUM_NOISE_SAMPLES = 16
SYMBOLS_PER_MATMUL = 256
SYMBOLS_PER_BATCH = 1 << 16


def _get_contexts(stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the two symbols before each position, left-padding each text with ``END_SYMBOL``."""
    previous = stream.take(positions - 1, mode="wrap")
    return np.column_stack(
        [
            np.where(
                previous == END_SYMBOL,
                END_SYMBOL,
                stream.take(positions - 2, mode="wrap"),
            ),
            previous,
        ]
    ).astype(np.intp)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    result = np.tanh(logits * 0.5)
    result *= 0.5
    result += 0.5
    return result


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given rows in place, using a complex view to add two components at a time."""
    sums = np.zeros(matrix.size // 2, complex)
    flat_indices = (
        np.arange(len(sums)).reshape(len(matrix), -1).take(row_indices.ravel(), axis=0)
    )
    np.add.at(sums, flat_indices.ravel(), updates.astype(float).ravel().view(complex))
    matrix += sums.view(float).reshape(matrix.shape)


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model whose ``unigram`` symbol probabilities also serve as the NCE noise distribution."""

    unigram: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray, seed: int) -> "LogBilinear":
        """Initialise a model that predicts ``unigram`` for every context."""
        rng = np.random.default_rng(seed)
        model = cls(
            unigram,
            np.zeros(
                len(unigram) * (2 * EMBEDDING_DIM + 1) + 2 * EMBEDDING_DIM**2,
                np.float32,
            ),
        )
        context_embeddings, position_matrices, _, _ = model.parts(model.weights)
        context_embeddings[:] = rng.normal(0, 0.1, context_embeddings.shape)
        position_matrices[:] = np.tile(np.eye(EMBEDDING_DIM), (2, 1))
        return model

    def parts(self, flat_params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the context embeddings, the two position matrices, the target embeddings and the biases."""
        num_symbols = len(self.unigram)
        vectors = flat_params[:-num_symbols].reshape(-1, EMBEDDING_DIM)
        return (
            vectors[:num_symbols],
            vectors[num_symbols:-num_symbols],
            vectors[-num_symbols:],
            flat_params[-num_symbols:],
        )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss. Each ``noise`` row is shared by an equal-sized group of examples."""
        context_embeddings, position_matrices, target_embeddings, biases = self.parts(
            self.weights
        )
        log_odds = float(np.log(noise.shape[1]))
        inputs = context_embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = inputs @ position_matrices
        predicted_groups = predicted.reshape(len(noise), -1, EMBEDDING_DIM)
        true_embeddings = target_embeddings.take(targets, axis=0)
        noise_embeddings = target_embeddings.take(noise, axis=0)
        true_scores = (
            np.einsum("ij,ij->i", predicted, true_embeddings) + biases[targets]
        )
        true_errors = _sigmoid(true_scores - log_odds)[:, None] - 1
        noise_errors = _sigmoid(
            predicted_groups @ noise_embeddings.mT + (biases[noise] - log_odds)[:, None]
        )
        grad_predicted = true_errors * true_embeddings + (
            noise_errors @ noise_embeddings
        ).reshape(predicted.shape)

        grad = np.zeros_like(self.weights)
        grad_contexts, grad_positions, grad_targets, grad_biases = self.parts(grad)
        _scatter_add_rows(grad_contexts, contexts, grad_predicted @ position_matrices.T)
        grad_positions[:] = inputs.T @ grad_predicted
        _scatter_add_rows(grad_targets, targets, true_errors * predicted)
        _scatter_add_rows(grad_targets, noise, noise_errors.mT @ predicted_groups)
        grad_biases += np.bincount(targets, true_errors.ravel(), len(biases))
        grad_biases += np.bincount(
            noise.ravel(), noise_errors.sum(axis=1).ravel(), len(biases)
        )
        return grad / len(targets)

    def trained(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
        rng: np.random.Generator,
    ) -> tuple["LogBilinear", int]:
        """Run one Adam pass over (stream, target positions) pairs; return the new model and the number of targets."""
        model = LogBilinear(self.unigram, self.weights.copy())
        first_moment, second_moment = np.zeros((2, len(model.weights)), np.float32)
        noise_cdf = np.cumsum(self.unigram)
        steps = num_targets = 0
        for stream, positions in examples:
            positions, num_targets = rng.permutation(positions), num_targets + len(
                positions
            )
            for start in range(0, len(positions), BATCH_SIZE):
                batch = positions[start : start + BATCH_SIZE]
                batch = np.resize(batch, len(batch) + -len(batch) % NOISE_SHARING_SIZE)
                uniform_samples = (
                    rng.random((len(batch) // NOISE_SHARING_SIZE, NUM_NOISE_SAMPLES))
                    * noise_cdf[-1]
                )
                noise = np.searchsorted(noise_cdf, uniform_samples, "right")
                grad = model.gradient(
                    _get_contexts(stream, batch), stream[batch].astype(np.intp), noise
                )
                steps += 1
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad * grad - second_moment)
                step_size = learning_rate * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
                model.weights[:] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
                )
        return model, num_targets

    def _predicted(self, contexts: np.ndarray) -> np.ndarray:
        context_embeddings, position_matrices, _, _ = self.parts(self.weights)
        return (
            context_embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
            @ position_matrices
        )

    def log_normalisers(self) -> np.ndarray:
        """Return the log softmax normaliser for every two-symbol context.

        The exponentiated scores factorise into one term per context symbol, so all sums reduce to a matrix product.
        """
        context_embeddings, position_matrices, target_embeddings, biases = self.parts(
            self.weights.astype(np.float64)
        )

        def compute_shifted_exp(predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scores = predicted @ target_embeddings.T
            max_scores = scores.max(axis=1, keepdims=True)
            scores -= max_scores
            return np.exp(scores, out=scores), max_scores

        last_factors, last_max = compute_shifted_exp(
            context_embeddings @ position_matrices[EMBEDDING_DIM:]
        )
        last_factors *= self.unigram * np.exp(biases)
        normalisers = np.empty(last_factors.shape, np.float32)
        for start in range(0, len(last_factors), SYMBOLS_PER_MATMUL):
            row_slice = slice(start, start + SYMBOLS_PER_MATMUL)
            first_factors, first_max = compute_shifted_exp(
                context_embeddings[row_slice] @ position_matrices[:EMBEDDING_DIM]
            )
            normalisers[row_slice] = (
                np.log(first_factors @ last_factors.T) + first_max + last_max.T
            )
        return normalisers

    def log_probabilities(
        self, streams: Iterable[np.ndarray], normalisers: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the natural log-probabilities of each stream's symbols, normalised exactly over all symbols.

        Callers that share a model can compute its ``log_normalisers`` once and pass them in.
        """
        _, _, target_embeddings, biases = self.parts(self.weights)
        normalisers = self.log_normalisers() if normalisers is None else normalisers
        for stream in streams:
            log_probs = np.empty(len(stream))
            for start in range(0, len(stream), SYMBOLS_PER_BATCH):
                positions = np.arange(
                    start, min(start + SYMBOLS_PER_BATCH, len(stream))
                )
                contexts = _get_contexts(stream, positions)
                targets = stream[positions]
                context_normalisers = normalisers.take(
                    contexts[:, 0] * len(biases) + contexts[:, 1]
                )
                scores = np.einsum(
                    "ij,ij->i",
                    self._predicted(contexts),
                    target_embeddings.take(targets, axis=0),
                )
                log_probs[positions] = (
                    np.log(self.unigram[targets])
                    + scores
                    + biases[targets]
                    - context_normalisers
                )
            yield log_probs
