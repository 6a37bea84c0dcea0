import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from wiresift.llm.language_model import LanguageModel, score_texts, train_and_score
from wiresift.llm.log_bilinear import END_SYMBOL, LogBilinear
from wiresift.llm.queries import language_model_scores

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def unigram_scores(rows, is_training):
    tokenized_docs = [[*tokenize(ascii_lower(row[1])), None] for row in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for token in tokens
    )
    total = counts.total()
    for row, tokens in zip(rows, tokenized_docs):
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield row[0], len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def random_network(symbols=7):
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(rng.dirichlet(np.ones(symbols)), seed=0)
    return LogBilinear(untrained.unigram, rng.normal(0, 0.3, len(untrained.weights)))


def test_gradient_matches_finite_differences_of_contrastive_loss():
    network = random_network()
    rng = np.random.default_rng(1)
    contexts = rng.integers(7, size=(6, 2))
    targets = rng.integers(7, size=6)
    noise = rng.integers(7, size=(2, 4))

    def compute_loss(weights):
        context_vectors, position_matrices, target_vectors, biases = network.parts(
            weights
        )
        logits = (
            context_vectors[contexts].reshape(6, -1)
            @ position_matrices
            @ target_vectors.T
            + biases
            - np.log(4)
        )
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[np.arange(6), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        ) / 6

    for direction in rng.normal(size=(4, len(network.weights))):
        finite_difference = (
            compute_loss(network.weights + 1e-6 * direction)
            - compute_loss(network.weights - 1e-6 * direction)
        ) / 2e-6
        assert network.gradient(contexts, targets, noise) @ direction == pytest.approx(
            finite_difference, rel=1e-5
        )


def test_probabilities_sum_to_one_and_context_resets_between_documents():
    network = random_network()
    log_probs = network.log_probabilities(
        np.array([3, 5, symbol, END_SYMBOL]) for symbol in range(7)
    )
    assert sum(
        math.exp(doc_log_probs[2]) for doc_log_probs in log_probs
    ) == pytest.approx(1, abs=1e-5)
    standalone, concatenated = network.log_probabilities(
        [np.array([4, 2, END_SYMBOL]), np.array([6, 6, END_SYMBOL, 4, 2, END_SYMBOL])]
    )
    assert standalone == pytest.approx(concatenated[3:])


def test_log_normalisers_match_per_context_sums():
    network = random_network(symbols=300)
    context_vectors, position_matrices, target_vectors, biases = network.parts(
        network.weights
    )
    contexts = np.random.default_rng(2).integers(300, size=(2000, 2))
    scores = (
        context_vectors[contexts].reshape(2000, -1)
        @ position_matrices
        @ target_vectors.T
        + biases
    )
    assert network.log_normalisers()[*contexts.T] == pytest.approx(
        np.log(np.exp(scores) @ network.unigram), abs=1e-6
    )


def test_edge_case_rows_match_unigram_reference(spark):
    rows = [
        *((doc_id, generate_text(doc_id)) for doc_id in range(20)),
        (20, "ONE one Über über </s> unseen"),
        *EDGE_CASE_ROWS,
    ]
    _, scored_df = train_and_score(
        with_conflicting_columns(make_documents_df(spark, rows)), col("doc_id") % 5 != 0
    )
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        unigram_scores(rows, lambda doc_id: doc_id is not None and doc_id % 5),
    )
    scored_rows = scored_df.collect()
    assert all(-math.inf < row.score < 0 and row.row == "mine" for row in scored_rows)
    first_score, second_score = (row.score for row in scored_rows if row.doc_id == 9005)
    assert first_score == pytest.approx(second_score)


def test_model_learns_word_order_unlike_unigram_baseline(spark, out):
    cycle = [f"w{i}" for i in range(12)]
    docs = make_documents_df(
        spark, [(doc_id, " ".join(cycle * 400)) for doc_id in range(60)], partitions=2
    )
    train_and_score(docs, lit(True))[0].save(spark, out)
    model = LanguageModel.load(spark, out)
    eval_df = make_documents_df(
        spark, [(0, " ".join(cycle * 5)), (1, " ".join(cycle[::-1] * 5))]
    )
    forward, backward = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 3 and backward.score < backward.base_score
    )


def test_handles_empty_training_set(spark):
    assert train_and_score(make_documents_df(spark, []), lit(True))[1].collect() == []
    rows = [(1, "a b"), (2, None)]
    _, scored_df = train_and_score(make_documents_df(spark, rows), lit(False))
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS), unigram_scores(rows, lambda doc_id: False)
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(1, 3 * math.log10(0.5)), (2, math.log10(0.5))],
        1e-6,
    )


def test_full_dataset_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    scored_df = language_model_scores(spark, data_dir)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        unigram_scores(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2),
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.05
    )
