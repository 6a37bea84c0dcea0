"""Find similar payloads without comparing all pairs.

Similarity is the Jaccard index of the payloads' shingle sets (substrings of five code points). Candidate pairs
are generated by joining on a shared rare shingle or MinHash band, then verified with the exact similarity.
Identical payloads are deduplicated first, so a frequent payload costs no more than any other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer

from wiresift.functions.expressions import (
    columns,
    literal,
    aliased_columns,
    with_columns_evaluated_once,
)
from wiresift.operators.joins import Lookup, join_lookup
from wiresift.operators.sampling import SEED
from wiresift.storage import materialize

SHINGLE_LENGTH = 5
MIN_SIMILARITY = 0.5
PREFIX_DIVISOR = 8
SET_COLUMNS = ("line_id", "size", "shingles")

# With 64 bands of 4 hashes, a pair of similarity 0.5 is found with probability 0.98 and one of 0.6 with 0.9999.
BANDS, BAND_HASHES = 64, 4
SHINGLE_BATCH_SIZE = 1024


def distinct_payloads(payloads: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``payload``, keeping the number of ``copies``, lowest ``line_id`` and that row's ``extra_cols``."""
    first_values = {name: f"min_by({name}, line_id)" for name in extra_cols}
    return payloads.groupBy("payload").agg(
        *aliased_columns(line_id="min(line_id)", copies="count(*)", **first_values)
    )


def with_shingles(payloads: DataFrame) -> DataFrame:
    """Add the distinct ``shingles`` of each full payload as 64-bit hashes, and their count as ``size``.

    A payload shorter than five code points is treated as a single shingle.
    """
    ngrams = f"regexp_extract_all(payload, '(?s)(?=(.{{{SHINGLE_LENGTH}}})).')"
    raw_shingles = f"if(length(payload) < {SHINGLE_LENGTH}, array(payload), {ngrams})"
    sets = payloads.withColumns(
        columns(
            shingles=f"array_distinct(transform({raw_shingles}, text -> xxhash64(text)))"
        )
    )
    return sets.withColumns(columns(size="bigint(size(shingles))"))


def _verify_candidates(
    candidates: DataFrame, sets: Lookup, threshold: float
) -> DataFrame:
    """Compute exact similarity for distinct (``line_id``, ``earlier_line_id``) pairs and filter by the threshold."""
    later = sets.select(*SET_COLUMNS)
    earlier = sets.select(
        *aliased_columns(
            earlier_line_id="line_id", earlier_size="size", earlier_shingles="shingles"
        )
    )
    pairs = later.attach_to(
        materialize(candidates), ["line_id"], "earlier_line_id", "inner"
    )
    pairs = earlier.attach_to(pairs, ["earlier_line_id"], "line_id", "inner")
    return (
        with_columns_evaluated_once(
            pairs, common="size(array_intersect(shingles, earlier_shingles))"
        )
        .select(
            "line_id",
            "earlier_line_id",
            *aliased_columns(similarity="common / (size + earlier_size - common)"),
        )
        .filter(f"similarity >= {literal(threshold)}")
    )


def _sort_shingles_by_frequency(sets: DataFrame, stored: DataFrame | None) -> Lookup:
    """Sort each set's shingles by ascending frequency, dropping those unique to it. ``size`` still includes them."""

    def build_postings(df: DataFrame, is_new: bool) -> DataFrame:
        return df.selectExpr(
            "line_id", "size", f"{is_new} AS is_new", "explode(shingles) AS shingle"
        )

    postings = build_postings(materialize(sets.select(*SET_COLUMNS)), True)
    if stored is not None:
        new_shingles = postings.select("shingle").distinct()
        postings = postings.unionByName(
            join_lookup(
                build_postings(stored, False),
                new_shingles,
                ["shingle"],
                "line_id",
                "semi",
            )
        )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    return Lookup.of(
        join_lookup(postings, shared_shingles, ["shingle"], "line_id", "inner")
        .groupBy("line_id", "size", "is_new")
        .agg(
            *aliased_columns(
                shingles="sort_array(collect_list(struct(holders, shingle))).shingle"
            )
        )
    )


def similar_pairs(
    sets: DataFrame, threshold: float = MIN_SIMILARITY, stored: DataFrame | None = None
) -> DataFrame:
    """Return all pairs within ``sets``, or between ``sets`` and ``stored``, that meet the similarity threshold.

    Uses prefix filtering with counts (Wang, Li and Feng, 2012). The sizes of two sets determine their required
    overlap. With shingles sorted rarest first, more than an eighth of that overlap must occur early enough in both
    sets to leave room for the remainder. Only these prefixes are joined, and there are no false negatives.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    sorted_sets = _sort_shingles_by_frequency(sets, stored)

    def ceil_multiply(ratio: Fraction, size: str) -> str:
        return f"(({size} * {ratio.numerator} - 1) div {ratio.denominator} + 1)"

    def suffix_overlap(overlap: str) -> str:
        return f"({overlap} - {overlap} div {PREFIX_DIVISOR})"

    def explode_prefixes(min_overlap_ratio: Fraction) -> DataFrame:
        prefix_length = f"int(greatest(size(shingles) - {suffix_overlap(ceil_multiply(min_overlap_ratio, 'size'))} + 1, 0))"
        prefix_expr = (
            f"posexplode(slice(shingles, 1, {prefix_length})) AS (position, shingle)"
        )
        exploded = sorted_sets.frame.selectExpr(
            "line_id", "size", "is_new", "size(shingles) AS shared", prefix_expr
        )
        return exploded.selectExpr(
            "shingle", "line_id", "size", "is_new", "shared - position AS remaining"
        )

    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix is sufficient for it.
    smaller_prefixes = explode_prefixes(2 * min_jaccard / (1 + min_jaccard)).toDF(
        "shingle", "other_id", "other_size", "other_new", "other_remaining"
    )
    pair_key = aliased_columns(
        line_id="greatest(line_id, other_id)",
        earlier_line_id="least(line_id, other_id)",
    )
    candidates = (
        join_lookup(
            explode_prefixes(min_jaccard),
            smaller_prefixes,
            ["shingle"],
            "line_id",
            "inner",
        )
        .filter(
            "(other_size < size OR other_size = size AND other_id < line_id) AND (is_new OR other_new)"
        )
        .withColumns(
            columns(
                overlap=ceil_multiply(
                    min_jaccard / (1 + min_jaccard), "(size + other_size)"
                )
            )
        )
        .filter(
            f"least(remaining, other_remaining) >= {suffix_overlap('overlap')} AND other_size >= overlap"
        )
        .groupBy(*pair_key, "overlap")
        .count()
        .filter(f"count > overlap div {PREFIX_DIVISOR}")
    )
    return _verify_candidates(
        candidates.drop("overlap", "count"), sorted_sets, threshold
    )


def _make_band_hasher(seed: int):
    """Build a UDF that maps a shingle set to one key per LSH band by combining the band's MinHash values."""
    hash_coeffs, band_coeffs = (
        np.random.default_rng(seed).integers(
            2**64, size=(2, BANDS * BAND_HASHES), dtype=np.uint64
        )
        | 1
    )

    def compute_band_keys(shingles: np.ndarray) -> np.ndarray:
        batches = np.split(
            shingles.view(np.uint64),
            range(SHINGLE_BATCH_SIZE, len(shingles), SHINGLE_BATCH_SIZE),
        )
        signature = np.min(
            [(batch[:, None] * hash_coeffs).min(axis=0) for batch in batches], axis=0
        )
        return (
            (signature * band_coeffs)
            .reshape(BANDS, BAND_HASHES)
            .sum(axis=1)
            .view(np.int64)
        )

    def band_keys(sets: pa.Array) -> pa.Array:
        return pa.array(
            [compute_band_keys(shingles.values.to_numpy()) for shingles in sets],
            pa.list_(pa.int64()),
        )

    return arrow_udf(band_keys, "array<bigint>")


def generate_candidate_pairs(
    postings: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return distinct pairs of items that share a ``key``, as ``later`` and ``earlier`` structs ordered by ``line_id``.

    An item is a posting's non-key columns; ``stored`` items only appear as ``earlier``. Near-duplicates share many
    keys, so each pair is emitted only for its lowest shared key, which avoids another shuffle to deduplicate.
    """
    item_expr = "struct(* EXCEPT (key)) AS item"
    items = materialize(postings.selectExpr("key", item_expr, "true AS is_new"))
    if stored is not None:
        stored_items = stored.selectExpr("key", item_expr, "false AS is_new")
        new_keys = items.select("key").distinct()
        items = items.union(
            materialize(join_lookup(stored_items, new_keys, ["key"], "item", "semi"))
        )
    shared_keys = items.groupBy("key").count().filter("count > 1").select("key")
    grouped = join_lookup(items, shared_keys, ["key"], "item", "semi").groupBy(
        "item", "is_new"
    )
    exploded = grouped.agg(
        *aliased_columns(keys="sort_array(collect_set(key))")
    ).selectExpr("*", "posexplode(keys) AS (place, key)")
    later = Lookup.of(
        exploded.selectExpr(
            "key", "item AS later", "is_new", "slice(keys, 1, place) AS lower_keys"
        )
    )
    earlier = later.select(
        "key", *aliased_columns(earlier="later", their_lower_keys="lower_keys")
    )
    pairs = earlier.attach_to(later.frame.filter("is_new"), ["key"], "later", "inner")
    is_first_match = "earlier.line_id < later.line_id AND NOT arrays_overlap(lower_keys, their_lower_keys)"
    return pairs.filter(is_first_match).select("later", "earlier")


def likely_similar_pairs(
    sets: DataFrame, threshold: float = MIN_SIMILARITY, seed: int = SEED
) -> DataFrame:
    """Approximate ``similar_pairs`` with MinHash LSH: 64 keys per payload, high recall and no false positives."""
    set_lookup = Lookup.of(sets.select(*SET_COLUMNS))
    bands = set_lookup.frame.select(
        "line_id", explode_outer(_make_band_hasher(seed)("shingles")).alias("key")
    )
    candidates = generate_candidate_pairs(bands).selectExpr(
        "later.line_id", "earlier.line_id AS earlier_line_id"
    )
    return _verify_candidates(candidates, set_lookup, threshold)


def rank_matches(pairs: DataFrame, score: str = "similarity") -> DataFrame:
    """Rank each payload's earlier matches by descending score, adding the rank as ``place``."""
    window = f"PARTITION BY line_id ORDER BY {score} DESC, earlier_line_id"
    return pairs.withColumns(columns(place=f"row_number() OVER ({window})"))


def summarize_matches(payloads: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the number of earlier matches and the best match for each payload."""
    aggs = aliased_columns(
        matches="count(*)",
        best_line_id="min_by(earlier_line_id, struct(-similarity, earlier_line_id))",
        best_similarity="max(similarity)",
    )
    return (
        payloads.select("line_id")
        .join(pairs.groupBy("line_id").agg(*aggs), "line_id", "left")
        .fillna(0, "matches")
    )
