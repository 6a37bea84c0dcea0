"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from wiresift.functions.expressions import aliased_columns
from wiresift.llm.components import connected_components
from wiresift.llm.frames import (
    PARTITION_ID_EXPR,
    unnest_columns,
    document_key,
    nest_columns,
    sanitized_text,
)
from wiresift.llm.hamming_links import build_fingerprint_edges
from wiresift.llm.screening import left_join_with_bloom_filter
from wiresift.llm.texts import map_text_batches, raw_bytes, split_words
from wiresift.operators.joins import join_lookup
from wiresift.storage import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle, including duplicates, and the index of the text it came from."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    )
    text_ends = np.cumsum(np.bincount(text_indices))[text_indices]
    is_first_word = np.diff(text_indices, prepend=-1) > 0
    shingle_starts = np.flatnonzero(
        is_first_word | (np.arange(len(words)) + shingle_words <= text_ends)
    )
    byte_starts = offsets[shingle_starts]
    byte_stops = (
        offsets[np.minimum(shingle_starts + shingle_words, text_ends[shingle_starts])]
        - 1
    )
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(buffer[start:stop], HASH_SEED)
        for start, stop in zip(byte_starts.data, byte_stops.data)
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), text_indices[shingle_starts]


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of the ``text`` column. A bit is 1 if it is set in over half the shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle. Null texts
    and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, text_indices = _shingle_hashes(texts, shingle_words)
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return {
            "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        }

    return map_text_batches(compute_fingerprints, "bits bigint", sanitized_text())[
        "bits"
    ]


def _with_group_min_key(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and the minimum key in its group (``first``).

    Fingerprints are deduplicated before the search, so any number of exact duplicates costs the same as one text.
    """
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        )
    )
    by_fingerprint = fingerprints.groupBy("fingerprint").agg(
        *aliased_columns(least_key="min(key)", copies="count(*)")
    )
    distinct, metrics = materialize_with_metrics(by_fingerprint, rows="count(*)")
    components = connected_components(
        build_fingerprint_edges(distinct, metrics["rows"], max_distance)
    )

    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_min_keys = members.groupBy("leader").agg(
        *aliased_columns(first="min(least_key)")
    )
    near_duplicates = join_lookup(
        members, component_min_keys, ["leader"], "fingerprint", "inner"
    ).select("fingerprint", "first")
    exact_matches = distinct.filter("copies > 1").selectExpr(
        "fingerprint", "least_key AS first"
    )
    group_min_keys = (
        near_duplicates.union(exact_matches)
        .groupBy("fingerprint")
        .agg(*aliased_columns(first="min(first)"))
    )
    grouped = join_lookup(
        fingerprints, group_min_keys, ["fingerprint"], PARTITION_ID_EXPR
    )
    return grouped.selectExpr("key", "fingerprint", "coalesce(first, key) AS first")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each input row.

    Groups are the connected components formed by linking full-text fingerprints with a Hamming distance of at most
    ``max_distance``. Null and empty texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    The minimum ignores null ids, so ``component_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input returns no rows.
    """
    grouped = _with_group_min_key(docs, shingle_words, max_distance)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with all columns unchanged.

    The row with the lowest ``doc_id`` is kept (nulls last), with ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    grouped = _with_group_min_key(docs, shingle_words, max_distance)
    keep_flags = grouped.groupBy("key").agg(
        *aliased_columns(stays="bool_or(key = first)", rows="count(*)")
    )
    # Most documents are kept as is, so only materialize the keys that need dropping or deduplicating.
    duplicate_keys = materialize(
        keep_flags.filter("NOT stays OR rows > 1").select("key", "stays")
    )
    keyed = nest_columns(docs, key=document_key())
    deduplicated = left_join_with_bloom_filter(keyed, duplicate_keys).filter(
        "stays IS NULL"
    )
    if not (keys_to_deduplicate := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            left_join_with_bloom_filter(keyed, keys_to_deduplicate)
            .filter("stays")
            .dropDuplicates(["key"])
        )
    return unnest_columns(deduplicated)
