"""Fuzzy matching of payloads using context-triggered piecewise hashes.

Two signatures score above 0 only if they have the same block size and share a seven-character n-gram.
Using those n-grams as join keys therefore finds exactly the same matches as an all-pairs comparison.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wiresift.functions.expressions import (
    columns,
    aliased_columns,
    inline_structs,
    struct,
)
from wiresift.functions.piecewise_hash import (
    MIN_BLOCK_SIZE,
    SIGNATURE_LENGTH,
    WINDOW,
    edit_distances,
    piecewise_hashes,
)
from wiresift.operators.similarity import rank_matches, generate_candidate_pairs

BATCH_BYTES = 1 << 20


def _compute_hashes(payloads: pa.Array) -> pa.Array:
    data = payloads.cast(pa.large_binary())
    split_indices = (
        np.flatnonzero(
            np.diff(pc.binary_length(data).to_numpy().cumsum() // BATCH_BYTES)
        )
        + 1
    )
    batches = np.split(data.to_numpy(zero_copy_only=False), split_indices)
    return pa.array(chain.from_iterable(map(piecewise_hashes, batches)), pa.string())


def _compute_edit_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(
        edit_distances(
            *(side.to_numpy(zero_copy_only=False) for side in (first, second))
        ),
        pa.int32(),
    )


def with_fuzzy_hash(payloads: DataFrame) -> DataFrame:
    """Add the ``fuzzy_hash`` of each non-empty ``payload``."""
    return payloads.withColumn(
        "fuzzy_hash", arrow_udf(_compute_hashes, "string")("payload")
    )


def _ngram_join_keys(hashes: DataFrame) -> DataFrame:
    """Explode hashes into n-gram join keys, plus a full-hash key (block size 0) so short identical hashes match."""
    starts = f"sequence(1, greatest(length(signature) - {WINDOW - 1}, 1))"
    ngrams = f"array_distinct(transform({starts}, start -> substring(signature, start, {WINDOW})))"
    signatures = inline_structs(
        [
            struct(block_size="size", signature="split_part(letters, ':', 1)"),
            struct(block_size="2 * size", signature="split_part(letters, ':', 2)"),
            struct(block_size="0L", signature="concat(size, ':', letters)"),
        ]
    )
    # Truncate runs of a repeated character to three, since longer runs add no information.
    normalized = (
        r"regexp_replace(substring_index(fuzzy_hash, ':', -2), r'(.)\1{3,}', '$1$1$1')"
    )
    return (
        hashes.select(
            "line_id",
            *aliased_columns(
                size="bigint(split_part(fuzzy_hash, ':', 1))", letters=normalized
            ),
        )
        .selectExpr("line_id", signatures)
        .filter(f"block_size = 0 OR length(signature) >= {WINDOW}")
        .selectExpr(
            "*", f"explode(if(block_size = 0, array(signature), {ngrams})) AS run"
        )
        .selectExpr(
            "line_id", "block_size", "signature", "xxhash64(block_size, run) AS key"
        )
    )


def find_fuzzy_matches(
    hashes: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Match each ``line_id`` to earlier rows, including ``history``, ranked by similarity from 100 down to 1."""
    scaled_distance = (
        f"distance * {SIGNATURE_LENGTH} div (length(signature) + length(other))"
    )
    # Cap the score, since short signatures with small block sizes cover too little data to be a strong match.
    cap = f"block_size div {MIN_BLOCK_SIZE} * least(length(signature), length(other))"
    scores = (
        generate_candidate_pairs(
            _ngram_join_keys(hashes),
            None if history is None else _ngram_join_keys(history),
        )
        .selectExpr(
            "later.*",
            "earlier.line_id AS earlier_line_id",
            "earlier.signature AS other",
        )
        .withColumn(
            "distance", arrow_udf(_compute_edit_distances, "int")("signature", "other")
        )
        .withColumns(
            columns(
                score=f"least(100 - 100 * ({scaled_distance}) div {SIGNATURE_LENGTH}, nullif({cap}, 0))"
            )
        )
        .groupBy("line_id", "earlier_line_id")
        .agg(*aliased_columns(score="int(max(score))"))
    )
    return rank_matches(scores.filter("score > 0"), "score")
