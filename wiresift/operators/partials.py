"""Run NumPy workloads in Spark tasks, either as mergeable partition summaries or as independent trials."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import aliased_columns

# Maximum number of summaries sent to a single task or collected to the driver.
FAN_IN = 64
PART_SCHEMA = "part bigint, content binary"


def _serialize_part(part_id: int, content: Any) -> pa.RecordBatch:
    return pa.record_batch({"part": [part_id], "content": [pickle.dumps(content)]})


def _deserialize_parts(parts: Iterable) -> list[Any]:
    return [
        pickle.loads(part["content"])
        for part in sorted(parts, key=lambda part: part["part"])
    ]


def add_up(first: tuple, second: tuple) -> tuple:
    """Merge two summaries by element-wise addition."""
    return tuple(left + right for left, right in zip(first, second))


def summarize_partitions(
    df: DataFrame,
    summarize_batches: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    merge: Callable[[tuple, tuple], tuple] = add_up,
    partitions: int | None = None,
) -> tuple | None:
    """Tree-reduce fixed-size summaries (tuples of numbers and arrays), returning None if there are none.

    Summaries are merged in partition order, so floating-point results are exactly reproducible.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = iter(summarize_batches(batches))
        if (first := next(summaries, None)) is not None:
            yield _serialize_part(
                TaskContext.get().partitionId(), reduce(merge, summaries, first)
            )

    def merge_group(group: pa.Table) -> pa.Table:
        parts = group.to_pylist()
        return pa.Table.from_batches(
            [
                _serialize_part(
                    parts[0]["part"] // FAN_IN, reduce(merge, _deserialize_parts(parts))
                )
            ]
        )

    parts = df.mapInArrow(summarize_partition, PART_SCHEMA)
    num_parts = partitions or df.rdd.getNumPartitions()
    while num_parts > FAN_IN:
        parts = parts.groupBy(
            *aliased_columns(parent=f"part div {FAN_IN}")
        ).applyInArrow(merge_group, PART_SCHEMA)
        num_parts = math.ceil(num_parts / FAN_IN)
    summaries = _deserialize_parts(parts.collect())
    return reduce(merge, summaries) if summaries else None


def run_trials(
    spark: SparkSession, trials: Sequence[Any], run_trial: Callable[[Any], Any]
) -> list[Any]:
    """Run independent trials across the cluster and return their results (plain values and arrays) in input order."""
    num_tasks = max(1, min(len(trials), 2 * spark.sparkContext.defaultParallelism))

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            for index in range(task_id, len(trials), num_tasks):
                yield _serialize_part(index, run_trial(trials[index]))

    return _deserialize_parts(
        spark.range(num_tasks, numPartitions=num_tasks)
        .mapInArrow(run_partition, PART_SCHEMA)
        .collect()
    )
