"""Link 64-bit fingerprints within a small Hamming distance, using pivot-based filtering.

Each fingerprint's distances to a fixed set of pivots are precomputed. By the triangle inequality, the difference
between two fingerprints' distances to any pivot is a lower bound on their Hamming distance, so a pair is pruned
as soon as one difference exceeds the threshold. The remaining candidates are verified exactly.

To distribute the work, fingerprints are bucketed into cells by masked bits, so that every matching pair shares a
cell. Skewed cells are split into tiles. Candidates are never capped, and a task sees one tile of a cell at a time.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiresift.functions.expressions import array, aliased_columns
from wiresift.llm.texts import sizes_to_offsets, slice_by_size
from wiresift.operators.joins import join_lookup

BITS = 64
# Rows of a Hadamard matrix: any two differ in half their bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(32, 64)
    ],
    np.uint64,
)
TARGET_CELL_ROWS = 256
MAX_CELLS_PER_ROW = 256
MAX_PART_ROWS = 1024
PAIRS_PER_BATCH = 1 << 16


def build_cell_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    With the bits split into ``b`` blocks, such pairs agree on at least ``b - max_distance``. More blocks give more,
    smaller cells but the same edges, so this uses the fewest blocks that keep the expected cell size small.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> BITS * (num_blocks - max_distance) // num_blocks
        > TARGET_CELL_ROWS
        and math.comb(num_blocks + 1, max_distance) <= MAX_CELLS_PER_ROW
    ):
        num_blocks += 1
    block_masks = [
        2**stop - 2**start
        for start, stop in pairwise(
            BITS * i // num_blocks for i in range(num_blocks + 1)
        )
    ]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        buffered = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from buffered


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs using vectorized union-find and return each row's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest, at most one edge per row, connecting all pairs within ``max_distance`` in each tile."""
    fingerprints = batch["fingerprint"].to_numpy()
    pivot_distances = np.bitwise_count(
        fingerprints.view(np.uint64) ^ PIVOTS[:, None]
    ).astype(np.int8)
    # Sort by tile and distance to the first pivot, so each row's candidates immediately follow it.
    sort_keys = (
        np.unique(batch["tile"].to_numpy(), return_inverse=True)[1] * 4 * BITS
        + pivot_distances[0]
    )
    order = np.lexsort((fingerprints, sort_keys))
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    sides = batch["side"].to_numpy()[order]
    pivot_distances = pivot_distances[:, order]
    roots = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - roots - 1
    )

    for part in slice_by_size(candidate_counts, PAIRS_PER_BATCH):
        left = np.repeat(np.arange(part.start, part.stop), candidate_counts[part])
        right = (
            left
            + 1
            + np.arange(len(left))
            - np.repeat(
                sizes_to_offsets(candidate_counts[part])[:-1], candidate_counts[part]
            )
        )
        candidates = np.flatnonzero(
            (sides[left] * sides[right] <= 0) & (roots[left] != roots[right])
        )
        for distances in pivot_distances[1:]:
            left, right = left[candidates], right[candidates]
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= max_distance
            )
        left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_pairs(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"one": fingerprints[roots[has_parent]], "other": fingerprints[has_parent]}
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    part_rows: int = MAX_PART_ROWS,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    Fingerprints must be distinct. Cells larger than ``part_rows`` are hashed into parts, with one tile per part pair.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"A distance lies from 0 to {BITS - 1} bits, not at {max_distance}."
        )
    signed_masks = np.array(
        build_cell_masks(num_fingerprints, max_distance), np.uint64
    ).view(np.int64)
    cell_keys = array(
        f"xxhash64({index}, fingerprint & {mask}L)"
        for index, mask in enumerate(signed_masks)
    )
    cells_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode({cell_keys}) AS cell"
    )
    skewed_cells_df = (
        cells_df.groupBy("cell")
        .agg(*aliased_columns(parts=f"ceil(count(*) / {part_rows})"))
        .filter("parts > 1")
    )
    replicated_df = join_lookup(
        cells_df, skewed_cells_df, ["cell"], "fingerprint"
    ).selectExpr(
        "fingerprint",
        "cell",
        "pmod(xxhash64(cell, fingerprint), coalesce(parts, 1)) AS own",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS partner",
    )
    tiles_df = replicated_df.selectExpr(
        "xxhash64(cell, least(own, partner), greatest(own, partner)) AS tile",
        "tinyint(sign(own - partner)) AS side",
        "fingerprint",
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        )

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_tile_edges, "one bigint, other bigint")
    )
