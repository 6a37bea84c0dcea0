from collections import Counter
from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from wiresift.errors import InputError
from wiresift.llm.mixing import (
    MixTarget,
    mix_sources,
    build_mixture_schedule,
    solve_exponent,
)

SIZES = np.array([100, 1000, 10_000])
SOURCES = np.array([2, 1, 1])
ROWS = [
    (
        doc_id,
        generate_text(doc_id, 5 + doc_id % 20),
        "ka",
        "big" if doc_id < 700 else "small" if doc_id < 800 else None,
    )
    for doc_id in range(830)
]
TARGET = MixTarget(block_tokens=150)


def weights(exponent):
    raw_weights = np.repeat(SIZES, SOURCES) ** exponent
    return raw_weights / raw_weights.sum()


@pytest.fixture(scope="module")
def schedule(spark):
    return (
        build_mixture_schedule(make_documents_df(spark, ROWS), TARGET)
        .orderBy("position")
        .collect()
    )


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    source_weights = weights(
        solve_exponent(
            SIZES, SOURCES, 11_200, MixTarget(entropy_bits=1.5, max_epochs=100)
        )
    )
    assert -source_weights @ np.log2(source_weights) == pytest.approx(1.5)
    source_weights = weights(
        solve_exponent(
            SIZES, SOURCES, 11_200, MixTarget(entropy_bits=1.5, max_epochs=3)
        )
    )
    assert 11_200 * source_weights[0] / 100 == pytest.approx(3)
    assert solve_exponent(SIZES, SOURCES, 11_200, MixTarget(flattening=0)) == 1
    assert solve_exponent(SIZES, SOURCES, 100, MixTarget(entropy_bits=9)) == 0
    with pytest.raises(InputError, match="epochs"):
        solve_exponent(SIZES, SOURCES, 50_000, MixTarget())


def test_sources_fill_token_quotas_to_within_one_document(schedule):
    source_tokens = Counter()
    sampled_tokens = Counter()
    for _, text, _, source in ROWS:
        source_tokens[source] += len(tokenize(text))
    for row in schedule:
        sampled_tokens[row.source] += row.n_tokens
    raw_weights = {
        source: count ** schedule[0].exponent for source, count in source_tokens.items()
    }
    assert 0 < schedule[0].exponent < 1
    sample_counts = Counter(row.doc_id for row in schedule)
    for source, raw_weight in raw_weights.items():
        quota = source_tokens.total() * raw_weight / sum(raw_weights.values())
        assert quota - 25 < sampled_tokens[source] <= quota
        full_epochs = quota // source_tokens[source]
        assert {sample_counts[row[0]] for row in ROWS if row[3] == source} <= {
            full_epochs,
            full_epochs + 1,
        }


def test_blocks_are_contiguous_and_sources_are_interleaved(schedule):
    assert [row.position for row in schedule] == list(range(len(schedule)))
    block_keys = [
        key
        for key, _ in groupby(schedule, lambda row: (row.source, row.epoch, row.block))
    ]
    assert len(block_keys) == len(set(block_keys))
    first_order, second_order = (
        [
            block
            for source, block_epoch, block in block_keys
            if (source, block_epoch) == ("small", epoch)
        ]
        for epoch in (0, 1)
    )
    assert (
        first_order != sorted(first_order)
        and second_order != first_order[: len(second_order)]
    )
    halves = schedule[: len(schedule) // 2], schedule[len(schedule) // 2 :]
    assert all(
        0.4 < np.mean([row.source == "big" for row in half]) < 0.9 for half in halves
    )


def test_rows_match_schedule_regardless_of_partitioning(spark, schedule, either_join):
    mixed_df = mix_sources(make_documents_df(spark, ROWS, partitions=7), TARGET)
    assert_same_rows(mixed_df, [ROWS[row.doc_id] for row in schedule])


def test_schedule_respects_custom_budget_and_seed(spark, schedule):
    sampled_rows = build_mixture_schedule(
        make_documents_df(spark, ROWS), replace(TARGET, budget=3000, seed=1)
    ).collect()
    assert 3000 - 3 * 25 < sum(row.n_tokens for row in sampled_rows) <= 3000
    assert {row.doc_id for row in sampled_rows} - {row.doc_id for row in schedule}


def test_proportional_weights_sample_edge_case_rows_once(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    mixed_df = mix_sources(docs, MixTarget(flattening=0))
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, docs.filter("source IS NOT NULL"))


def test_input_without_tokens_returns_no_rows(spark):
    assert build_mixture_schedule(make_documents_df(spark, [])).collect() == []
    assert mix_sources(make_documents_df(spark, EDGE_CASE_ROWS[:3])).collect() == []


@pytest.mark.parametrize("budget", [1005, 4005])
def test_quota_cutoff_splits_group_of_duplicate_rows(spark, either_join, budget):
    docs = make_documents_df(
        spark,
        [(None, generate_text(1, 10))] * 300
        + [(doc_id, generate_text(doc_id, 10)) for doc_id in range(5)],
    )
    target = replace(TARGET, budget=budget)
    assert mix_sources(docs, target).count() == budget // 10
    assert sorted(
        row.position for row in build_mixture_schedule(docs, target).collect()
    ) == list(range(budget // 10))
