"""Tests for quantiles, row numbering, joins, sampling and merging partition summaries."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.comparing import assert_same_rows
from wiresift.functions.expressions import literal, aliased_columns
from wiresift.operators import quantiles as quantile_module
from wiresift.operators.joins import join_lookup, salted_join
from wiresift.operators.ordering import number_rows, running_totals, top_n_rows
from wiresift.operators.partials import FAN_IN, run_trials, summarize_partitions
from wiresift.operators.quantiles import compute_quantiles
from wiresift.operators.sampling import (
    first_rows,
    sample_rows,
    sample_by_key,
    stratified_split,
)

QUANTILE_PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.95, 1]


@pytest.mark.parametrize(
    "text", ["", "it's", "back\\slash", "${env:HOME}", "Déni 🐚", "a\0b\n", "`"]
)
def test_strings_round_trip_as_sql_literals(spark, text):
    assert (
        spark.range(1).select(*aliased_columns(value=literal(text))).first().value
        == text
    )


@pytest.mark.parametrize(
    "rows, buckets",
    [(1, 20_000), (2, 20_000), (151, 20_000), (200_000, 20_000), (200_000, 50)],
)
def test_quantiles_are_exact(spark, monkeypatch, rows, buckets):
    monkeypatch.setattr(quantile_module, "BUCKETS_PER_RANGE", buckets)
    rng = np.random.default_rng(rows)
    data = {
        "spread": rng.lognormal(0, 4, rows),
        "signed": rng.normal(size=rows) * 10.0 ** rng.integers(-320, 300, rows),
        "narrow": 1.7e12 + rng.random(rows),
        "sorted": np.arange(rows, dtype=float),
        "tied": np.where(rng.random(rows) < 0.4, 7.0, rng.integers(0, 20, rows)),
    }
    result = compute_quantiles(
        spark.createDataFrame(pa.table(data)),
        {name: name for name in data},
        QUANTILE_PROBABILITIES,
    )
    for name, values in data.items():
        assert [
            result[name].quantile(probability) for probability in QUANTILE_PROBABILITIES
        ] == pytest.approx(np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-12)


@pytest.mark.parametrize(
    "present",
    [
        [],
        [4.0],
        [1.0, 9.0],
        [5.0, 1.0, 3.0, 8.0, 2.0],
        [float(n * n) for n in range(14)],
    ],
)
def test_quantiles_skip_or_impute_null_and_non_finite_values(spark, present):
    df = spark.createDataFrame(
        [(value,) for value in [*present, None, math.nan, -math.inf]], "x double"
    )
    result = compute_quantiles(df, {"x": "x"}, QUANTILE_PROBABILITIES, filled=True)["x"]
    expected = (
        np.quantile(present + 3 * [np.median(present)], QUANTILE_PROBABILITIES).tolist()
        if present
        else [None] * len(QUANTILE_PROBABILITIES)
    )
    assert (result.count, result.missing) == (len(present), 3)
    assert [
        result.quantile(probability, filled=True)
        for probability in QUANTILE_PROBABILITIES
    ] == pytest.approx(expected)


def test_row_numbers_and_running_totals_span_partitions(spark, setting):
    df = spark.range(3000).selectExpr(
        "id * 7919 % 3001 AS key", "if(id % 3 = 0, 'hot', string(id % 5)) AS team"
    )
    rows = sorted(df.collect())
    team_counts = Counter()
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_same_rows(
            number_rows(df, ["key"], "n"), [(*row, n) for n, row in enumerate(rows, 1)]
        )
        for row in sorted(
            number_rows(df, ["key"], "n", start=0, per=["team"]).collect()
        ):
            assert row.n == team_counts[row.team]
            team_counts[row.team] += 1
        cumulative_df, totals = running_totals(df, [desc("key")], so_far="key")
    keys = [row.key for row in reversed(rows)]
    assert_same_rows(cumulative_df.select("key", "so_far"), zip(keys, accumulate(keys)))
    assert totals == {"so_far": sum(keys)}


def test_first_and_top_rows(spark):
    # Adjacent keys of this magnitude are indistinguishable when cast to double.
    df = spark.range(2**60, 2**60 + 2000)
    assert_same_rows(
        first_rows(df, "id", 700, "n"), [(2**60 + n, n + 1) for n in range(700)]
    )
    assert_same_rows(
        top_n_rows(df, [desc("id")], 2), [(2**60 + 1999, 1), (2**60 + 1998, 2)]
    )


def _make_skewed_join_inputs(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    return skewed_df, spark.range(1, 9000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS note"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_join_matches_standard_join(spark, either_join, how):
    skewed_df, lookup_df = _make_skewed_join_inputs(spark)
    result_df = join_lookup(skewed_df, lookup_df, ["key"], "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert (
        result_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(result_df))
        .isEmpty()
    )


def test_salting_spreads_hot_and_null_keys(spark, setting):
    with setting("spark.sql.adaptive.enabled", "false"):
        joined_df = salted_join(*_make_skewed_join_inputs(spark), ["key"], "id", "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_sampling_is_deterministic_by_key(spark):
    df = spark.range(20_000)
    sampled_ids = {row.id for row in sample_by_key(df, "id", 0.1).collect()}
    assert abs(len(sampled_ids) - 2000) < 1.5 * math.sqrt(20_000)
    assert {
        row.id
        for row in sample_by_key(
            spark.range(30_000).repartition(3), "id", 0.1
        ).collect()
    } >= sampled_ids
    sampled_rows = sample_rows(df, "id", 500, 20_000).collect()
    assert len(set(sampled_rows)) == 500
    assert 190 < sum(row.id < 10_000 for row in sampled_rows) < 310
    assert sampled_rows == sample_rows(df.repartition(5), "id", 500, 20_000).collect()
    with pytest.raises(ValueError, match="sample rate"):
        sample_by_key(df, "id", 1.5)


def test_split_is_exact_within_every_stratum(spark):
    df = spark.range(1003).selectExpr(
        "id", "CASE WHEN id < 2 THEN 'rare' WHEN id < 300 THEN 'a' ELSE 'b' END AS kind"
    )
    split_df = stratified_split(df, "id", "kind")
    for _, stratum in split_df.toPandas().groupby("kind"):
        fold_sizes = [(stratum.fold == fold).sum() for fold in range(3)]
        assert abs(stratum.held_out.sum() - len(stratum) / 5) < 1
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert (stratum.fold.isna() == stratum.held_out).all()
    assert_same_rows(split_df, stratified_split(df.orderBy(desc("id")), "id", "kind"))


def test_many_summaries_merge_in_partition_order(spark):
    df = spark.range(500, numPartitions=FAN_IN + 6)
    (ids,) = summarize_partitions(
        df, lambda batches: ((batch["id"].to_pylist(),) for batch in batches)
    )
    assert ids == list(range(500))
    assert (
        summarize_partitions(
            spark.range(5).where("id > 9"), lambda batches: ((1,) for _ in batches)
        )
        is None
    )
    assert run_trials(spark, range(40), lambda trial: trial * trial) == [
        trial * trial for trial in range(40)
    ]
