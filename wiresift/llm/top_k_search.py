"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Candidates are hash-partitioned into shards and their dimensions are split into ``m`` slices. Each slice of a shard
yields one list of partial scores per query, and a score is the sum of its ``m`` partial scores.

1. Select candidates from the top of each local list. The k-th best of their scores is a safe cutoff.
2. Send the cutoff to every list. A score that reaches it has a partial score of at least ``cutoff / m``, so only
   the entries at or above that uniform threshold are needed.
3. Compute the missing partial scores of these candidates exactly, and rank the top k.

All lists for a candidate are in the same task, so only a few result rows per query and shard are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, floor, lit, transform, when

from wiresift.functions.expressions import aliased_columns
from wiresift.operators.ordering import top_n_rows
from wiresift.storage import materialize_with_metrics

NUM_SLICES = 2
# With squared norms below this limit, no score, partial score or bound can overflow 64 bits.
SCORE_LIMIT = 2**62
MAX_EXACT_DOUBLE_INT = 2**53
SCORES_PER_BATCH = 1 << 19
# Fetch this many times k candidates per query across all shards, so that the cutoff is tight.
OVERFETCH_FACTOR = 3
ENTRY_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class TilingConfig:
    """Number of candidates and queries per task. Each side is replicated once per partition of the other."""

    shard_rows: int = 8192
    block_queries: int = 2048


@dataclass(frozen=True)
class _ScoreLists:
    """Score lists for a batch of queries against one shard. An entry's index is ``query * candidates + candidate``."""

    queries: pa.Table
    vec_ids: np.ndarray
    query_slices: list[np.ndarray]
    shard_slices: list[np.ndarray]

    def partial_scores(self) -> Iterator[np.ndarray]:
        for queries, candidates in zip(self.query_slices, self.shard_slices):
            yield (queries @ candidates.T).astype(np.int64)

    def look_up(self, slice_idx: int, entries: np.ndarray) -> np.ndarray:
        """Compute the partial scores of the given entries for one slice."""
        queries = self.query_slices[slice_idx]
        candidates = self.shard_slices[slice_idx]
        batches = np.array_split(
            entries, 1 + len(entries) * queries.shape[1] // SCORES_PER_BATCH
        )
        pairs = (np.divmod(batch, len(self.vec_ids)) for batch in batches)
        return np.concatenate(
            [np.einsum("ij,ij->i", queries[q], candidates[c]) for q, c in pairs]
        ).astype(np.int64)

    def best(self, entries: np.ndarray, scores: np.ndarray, limit: int) -> pa.Table:
        """Return the top ``limit`` entries per query, excluding self-matches."""
        query_idx, candidate_idx = np.divmod(entries, len(self.vec_ids))
        matches = np.stack(
            [
                self.queries["vec_id"].to_numpy()[query_idx],
                self.vec_ids[candidate_idx],
                scores,
            ]
        )
        matches = matches[:, matches[0] != matches[1]]
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
        return pa.table(list(matches[:, ranks < limit]), ENTRY_SCHEMA)


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _iter_score_lists(queries: pa.Table, shard: pa.Table) -> Iterator[_ScoreLists]:
    """Yield a tile's score lists in query batches. Doubles multiply faster, so they are used whenever they are exact."""
    if not len(queries) or not len(shard):
        return
    width = max(
        1,
        min(
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (queries, shard)
        ),
    )
    query_matrix = _pad_vectors(queries["vector"], width)
    shard_matrix = _pad_vectors(shard["vector"], width)
    if (
        width * int(np.abs(query_matrix).max()) * int(np.abs(shard_matrix).max())
        < MAX_EXACT_DOUBLE_INT
    ):
        query_matrix = query_matrix.astype(np.float64)
        shard_matrix = shard_matrix.astype(np.float64)
    vec_ids = shard["vec_id"].to_numpy()
    shard_slices = np.array_split(shard_matrix, NUM_SLICES, axis=1)
    batch_size = max(1, SCORES_PER_BATCH // len(shard))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        yield _ScoreLists(
            queries[batch],
            vec_ids,
            np.array_split(query_matrix[batch], NUM_SLICES, axis=1),
            shard_slices,
        )


def _select_candidates(lists: _ScoreLists, k: int, shard_limit: int) -> pa.Table:
    """Run phase 1. Take one extra entry from each list, because the top k may include a self-match."""
    top_n = min(k + 1, len(lists.vec_ids))
    row_starts = np.arange(len(lists.queries))[:, None] * len(lists.vec_ids)
    entries = np.unique(
        [
            np.argpartition(partials, -top_n)[:, -top_n:] + row_starts
            for partials in lists.partial_scores()
        ]
    )
    return lists.best(
        entries,
        sum(lists.look_up(slice_idx, entries) for slice_idx in range(NUM_SLICES)),
        shard_limit,
    )


def _collect_and_resolve(lists: _ScoreLists, k: int) -> pa.Table:
    """Run phases 2 and 3. Candidates tied at the cutoff are kept only up to the id that set the cutoff."""
    cutoffs = lists.queries["cutoff"].to_numpy()
    last_ids = lists.queries["last_id"].to_numpy()
    thresholds = -(-cutoffs // NUM_SLICES)
    hits_by_slice = []
    for partials in lists.partial_scores():
        hits = np.flatnonzero(partials >= thresholds[:, None])
        hits_by_slice.append((hits, partials.ravel()[hits]))
    entries = np.sort(np.concatenate([hits for hits, _ in hits_by_slice]))
    entries = entries[np.diff(entries, prepend=-1) > 0]

    scores = np.zeros(len(entries), np.int64)
    for slice_idx, (hits, hit_scores) in enumerate(hits_by_slice):
        seen = np.zeros(len(entries), bool)
        seen[np.searchsorted(entries, hits)] = True
        scores[seen] += hit_scores
        scores[~seen] += lists.look_up(slice_idx, entries[~seen])
    query_idx, candidate_idx = np.divmod(entries, len(lists.vec_ids))
    min_scores = cutoffs[query_idx] + (
        lists.vec_ids[candidate_idx] > last_ids[query_idx]
    )
    return lists.best(entries[scores >= min_scores], scores[scores >= min_scores], k)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Non-finite or out-of-range components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < SCORE_LIMIT, floor(scaled))

    return transform(vector, quantize_component)


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id and assigned a ``part`` index, and the partition count."""
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2)) < {SCORE_LIMIT}"
    )
    deduped_df, metrics = materialize_with_metrics(
        valid_df.groupBy("vec_id").agg(*aliased_columns(vector="min(vector)")),
        rows="count(*)",
    )
    num_partitions = max(1, math.ceil(metrics["rows"] / rows_per_partition))
    return (
        deduped_df.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {num_partitions})) AS part"
        ),
        num_partitions,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches the
    candidate with the same id. Ranks start at 1, and ties are broken by ascending id. Shorter vectors are
    zero-padded. Rows with a null id, vector or component are dropped, as are vectors with an L2 norm of 2**31 or
    more, whose scores could overflow 64 bits. For duplicate ids, only the lexicographically smallest vector is
    kept. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    queries, num_blocks = _partition_vectors(queries, tiling.block_queries)
    candidates, num_shards = _partition_vectors(candidates, tiling.shard_rows)
    replicated_candidates = candidates.selectExpr(
        f"explode(sequence(0, {num_blocks - 1})) AS block",
        "part AS shard",
        "vec_id",
        "vector",
    )

    def search_tiles(
        query_df: DataFrame, phase: Callable[[_ScoreLists], pa.Table]
    ) -> DataFrame:
        def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [
                    ENTRY_SCHEMA.empty_table(),
                    *map(phase, _iter_score_lists(block, shard)),
                ]
            ).combine_chunks()

        replicated_queries = query_df.withColumnRenamed("part", "block").selectExpr(
            "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
        )
        tiles = replicated_queries.groupBy("block", "shard").cogroup(
            replicated_candidates.groupBy("block", "shard")
        )
        entries = tiles.applyInArrow(
            process_tile, "query_id bigint, vec_id bigint, score bigint"
        )
        return top_n_rows(entries, [desc("score"), "vec_id"], k, per=["query_id"])

    shard_limit = min(k, math.ceil(OVERFETCH_FACTOR * k / num_shards))
    kth_best = search_tiles(
        queries, lambda lists: _select_candidates(lists, k, shard_limit)
    ).filter(f"place = {k}")
    cutoffs = kth_best.selectExpr(
        "query_id AS vec_id", "score AS cutoff", "vec_id AS last_id"
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left").withColumns(
        {
            "cutoff": coalesce("cutoff", lit(-SCORE_LIMIT)),
            "last_id": coalesce("last_id", lit(0)),
        }
    )
    ranked_df = search_tiles(with_cutoffs, lambda lists: _collect_and_resolve(lists, k))
    return ranked_df.selectExpr("query_id", "place AS rank", "vec_id", "score")
