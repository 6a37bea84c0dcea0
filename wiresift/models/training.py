"""Mini-batch Adam for small networks, distributed by parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch every shard of the data trains from the same weights, and the results are averaged. That takes
one scan and no shuffle of data per epoch. Shards are fixed by their number and the row keys, so a fit does not
depend on the cluster, and a lost task can simply be run again.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wiresift.operators.partials import summarize_partitions
from wiresift.operators.sampling import uniform_by_key

# Adam's decay rates and guard (Kingma and Ba, 2015).
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
GUARD = 1e-8

# Shards, and the steps that each takes per epoch, both grow with the square root of the rows.
ROWS_PER_SQUARED_SHARD = 1024

Block = Sequence[np.ndarray]
Gradient = Callable[[np.ndarray, Block, np.random.Generator], tuple[float, np.ndarray]]

# The weights with Adam's two moments, stacked, and the number of steps taken.
OptimizerState = tuple[np.ndarray, float]
Epoch = Callable[[OptimizerState, int, float], tuple[OptimizerState, float]]


def flatten(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """A network's arrays as one vector, which the optimizer updates in a single step."""
    return np.concatenate([part.ravel() for part in arrays], dtype=np.float32)


def unflatten(
    weights: np.ndarray, shapes: Iterable[tuple[int, ...]]
) -> list[np.ndarray]:
    """Views of a weight vector in the given shapes."""
    parts, start = [], 0
    for shape in shapes:
        parts.append(weights[start : start + math.prod(shape)].reshape(shape))
        start += math.prod(shape)
    return parts


def initial_state(weights: np.ndarray) -> OptimizerState:
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]), 0


def adam_pass(
    gradient: Gradient,
    state: OptimizerState,
    blocks: Iterable[Block],
    learning_rate: float,
    batch_size: int,
    rng: np.random.Generator,
) -> tuple[OptimizerState, float, int]:
    """Train once through the blocks; give the new state, the summed loss and the number of rows."""
    stacked, steps = state[0].copy(), state[1]
    weights, first, second = stacked
    total_loss, rows = 0.0, 0
    for block in blocks:
        order = rng.permutation(len(block[0]))
        for start in range(0, len(order), batch_size):
            picked = order[start : start + batch_size]
            loss, slope = gradient(weights, [part[picked] for part in block], rng)
            total_loss = total_loss + loss * len(picked)
            rows = rows + len(picked)
            steps = steps + 1
            first += (1 - FIRST_DECAY) * (slope - first)
            second += (1 - SECOND_DECAY) * (slope * slope - second)
            weights -= (
                learning_rate
                / (1 - FIRST_DECAY**steps)
                * first
                / (np.sqrt(second / (1 - SECOND_DECAY**steps)) + GUARD)
            )
    return (stacked, steps), total_loss, rows


@contextmanager
def sharded_epochs(
    frame: DataFrame,
    key: str,
    rows: int,
    block_of: Callable[[pa.RecordBatch], Block],
    gradient: Gradient,
    batch_size: int,
    seed: int,
    shards: int | None = None,
) -> Iterator[Epoch]:
    """Provide a function that trains one epoch over all rows of a stored frame and gives its mean loss.

    The number of ``shards`` is part of the model: more of them run in parallel but take fewer steps each. By
    default it is sqrt(rows / 1024), rounded up.
    """
    count = shards or max(1, math.ceil(math.sqrt(rows / ROWS_PER_SQUARED_SHARD)))
    random_order = expr(uniform_by_key(key, seed, "shard"))
    dealt = (
        frame.repartition(count, key)
        .sortWithinPartitions(random_order, key)
        .drop(key)
        .persist()
    )

    def epoch(
        state: OptimizerState, number: int, learning_rate: float
    ) -> tuple[OptimizerState, float]:
        def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rng = np.random.default_rng([seed, number, TaskContext.get().partitionId()])
            (stacked, steps), loss, seen = adam_pass(
                gradient, state, map(block_of, batches), learning_rate, batch_size, rng
            )
            yield stacked.astype(np.float64) * seen, steps * seen, loss, seen

        stacked, steps, loss, seen = summarize_partitions(
            dealt, train_shard, partitions=count
        )
        return ((stacked / seen).astype(np.float32), steps / seen), loss / seen

    try:
        yield epoch
    finally:
        dealt.unpersist()
