import random

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from wiresift.llm.components import connected_components
from wiresift.llm.hamming_links import build_cell_masks, build_fingerprint_edges
from wiresift.llm.queries import near_duplicate_groups
from wiresift.llm.simhash import drop_near_duplicates, group_near_duplicates


def reference_simhash(text):
    words = tokenize(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def find_close_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    component_by_fingerprint = {
        member: component
        for component in reference_components(find_close_pairs(set(fingerprints)))
        for member in component
    }
    for row, fingerprint in zip(rows, fingerprints):
        doc_ids = [
            other_row[0]
            for other_row, other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint
            in component_by_fingerprint.get(fingerprint, {fingerprint})
        ]
        yield row[0], fingerprint, min(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )


def test_grouping_matches_brute_force_on_edge_cases_and_near_duplicates(
    spark, either_join
):
    near_duplicates = [
        (100 + i, generate_text(50, 900) + f" tail{i} " * (i % 9)) for i in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (None, near_duplicates[0][1]),
        (1, "ONE"),
        (2, "a  b\nc"),
        (3, "A B C"),
        (4, "É"),
        (5, "é"),
    ]
    result = group_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in result
        ],
        reference_duplicate_groups(rows),
    )
    assert len({row.fingerprint for row in result if row.component_id == 100}) > 5


@pytest.mark.parametrize(
    ("distance", "claimed_count"), [(0, 500), (4, 500), (4, 10**10), (7, 500)]
)
def test_edges_in_dense_cells_match_brute_force_components(
    spark, setting, distance, claimed_count
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 7)))
        for _ in range(500)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        edges = build_fingerprint_edges(
            fingerprints_df, claimed_count, distance, part_rows=16
        ).collect()
    assert reference_components(edges) == reference_components(
        find_close_pairs(signed_fingerprints, distance)
    )


def test_cell_mask_count_grows_with_corpus_size():
    assert [
        len(build_cell_masks(count, 4)) for count in (10**5, 10**8, 10**10)
    ] == [5, 15, 35]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-1, -leaf) for leaf in range(2, 200)]
        + [(900, 900), (1, 0)]
    )
    assignments = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    assert len(assignments) == 500 and len({row.leader for row in assignments}) == 2
    assert reference_components(assignments) == reference_components(edges)


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    duplicates = [
        (doc_id, generate_text(4), "ka", "mirror") for doc_id in range(10, 300)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8, 11, 12)] + duplicates[:1]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(make_documents_df(spark, expected))
    )


def test_empty_table(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_on_full_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(rows)
    ]
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)
