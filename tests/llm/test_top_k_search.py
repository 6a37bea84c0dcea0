import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from wiresift.llm.queries import nearest_vectors
from wiresift.llm.statements import NEAREST_VECTORS
from wiresift.llm.top_k_search import TilingConfig, quantize_vector, top_inner_products


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize(
    "spread", [1, 40, 2**29], ids=["ties", "usual", "beyond doubles"]
)
@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(shard_rows=12, block_queries=8)],
    ids=["one tile", "many"],
)
def test_search_matches_brute_force(spark, spread, tiling):
    matrix = np.random.default_rng(0).integers(-spread, spread + 1, (300, 7))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -50))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), 6, tiling
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::10], rows, 6))


def test_search_handles_negative_scores_and_best_match_not_maximal_in_any_dimension(
    spark,
):
    skewed_vectors = [
        (vec_id, [9, -8] if vec_id % 2 else [-8, 9]) for vec_id in range(1, 40)
    ]
    rows = [*skewed_vectors, (99, [3, 3])]
    queries = [(0, [1, 1]), (100, [-1, -1])]
    result_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 2
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 2))


def test_search_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [0.5, -0.001]), (1, [1.0]), (2, []), (3, [-0.25, 0.75, 2.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (9, [1e9]),
        (None, [1.0]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], (1, [2.0]), *invalid_rows],
        "vec_id long, vector array<double>",
    )
    quantized_df = df.withColumns(
        {
            "vector": quantize_vector("vector", 64),
            "score": lit("mine"),
            "part": lit("mine"),
        }
    )
    rows = [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]
    assert_same_rows(
        top_inner_products(quantized_df, quantized_df, 20),
        brute_force_top_k(rows, rows, 20),
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert all(
        top_inner_products(*inputs, 3).collect() == []
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )


def test_nearest_vectors_on_full_table(spark, data_dir):
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    rows = [
        (row.vec_id, [math.floor(64 * value) for value in row.embedding])
        for row in embeddings
    ]
    assert_same_rows(
        nearest_vectors(spark, data_dir),
        brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20),
    )


def test_nearest_vectors_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS).to_arrow_table()
    result = nearest_vectors(spark, data_dir).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)
