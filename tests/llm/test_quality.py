"""Tests for text statistics, adaptive quality rules and the boosted tree classifier."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from wiresift.llm.boosted_trees import BoostingConfig, FlatTrees, fit_boosted_trees
from wiresift.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    with_quality_features,
)
from wiresift.llm.quality_rules import (
    filter_quality,
    evaluate_quality,
    merge_sketches,
    sketch_quality,
)
from wiresift.llm.queries import quality_scores, quality_verdicts

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text_with_symbols(seed):
    """Generate text with a symbol appended to every second word."""
    return " ".join(
        word + "#" * (i % 2) for i, word in enumerate(tokenize(generate_text(seed)))
    )


def collect_failed_rules(evaluated_df):
    return {
        row.doc_id: row.failed_rules
        for row in evaluated_df.filter("NOT kept").collect()
    }


def test_counts_match_reference(spark):
    texts = [
        "a b",
        "c a b c",
        "a b c a b c",
        "a a a a",
        "x\r\nx\nx\r\n \n \nx",
        "<#> |$|",
        generate_text(7, 49),
        generate_text(7, 50),
    ]
    half_repeated_text = " ".join(["p q r s t"] * 6 + [f"w{i}" for i in range(30)])
    rows = [
        *enumerate([*texts, half_repeated_text, half_repeated_text + " p q r"]),
        *EDGE_CASE_ROWS,
    ]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        evaluated_df.select(*COUNT_COLUMNS),
        [reference_counts(*row[:2]) for row in rows],
    )
    assert evaluated_df.filter("base_failed AND kept").isEmpty()


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    baseline_rows = [
        (doc_id, generate_text(doc_id), "ka", "web") for doc_id in range(200)
    ]
    baseline_rows += [
        (doc_id, generate_text_with_symbols(doc_id), "ka", None)
        for doc_id in range(200, 220)
    ]
    baseline_rows += [
        (doc_id, generate_text_with_symbols(doc_id), "el", f"site{doc_id}")
        for doc_id in range(220, 240)
    ]
    probe_groups = [
        ("ka", "web"),
        ("ka", None),
        ("ka", "tiny"),
        ("el", "tiny"),
        (None, "tiny"),
    ]
    rows = baseline_rows + [
        (1000 + i, generate_text_with_symbols(0), *group)
        for i, group in enumerate(probe_groups)
    ]
    evaluated_df = evaluate_quality(make_documents_df(spark, rows), min_peers=20)
    assert collect_failed_rules(evaluated_df) == dict.fromkeys(
        [1000, 1002, 1004], ["symbols"]
    )


def test_each_rule_flags_only_its_own_violation(spark):
    invalid_text_by_rule = {
        "word_length": " ".join(word * 6 for word in tokenize(generate_text(0))),
        "capitals": generate_text(0).upper(),
        "punctuation": generate_text(0).replace(" ", ",, "),
        "duplicate_lines": "".join(
            f"{line}\nmenu\nback\n" for line in generate_text(0, 400).split("\n")
        ),
        "repeated_words": generate_text(0)
        + " "
        + " ".join([generate_text(1, 10)] * 11),
    }
    rows = [
        *enumerate(invalid_text_by_rule.values(), 1000),
        *((doc_id, generate_text(doc_id)) for doc_id in range(40)),
    ]
    rows.append(
        (99, f"{generate_text(2, 12)}\n{generate_text(3, 28)}\n{generate_text(2, 12)}")
    )
    assert collect_failed_rules(evaluate_quality(make_documents_df(spark, rows))) == {
        doc_id: [rule] for doc_id, rule in enumerate(invalid_text_by_rule, 1000)
    }


def test_merged_partial_sketches_match_full_sketch(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id), "ka", f"s{doc_id % 3}")
            for doc_id in range(60)
        ],
    )
    merged_sketch = merge_sketches(
        sketch_quality(docs_df.filter("doc_id < 25")),
        sketch_quality(docs_df.filter("doc_id >= 25")),
    )
    assert_same_rows(merged_sketch, sketch_quality(docs_df))
    assert_same_rows(
        filter_quality(
            make_documents_df(
                spark, [(1, generate_text_with_symbols(1)), (2, generate_text(2))]
            ),
            merged_sketch,
        ).select("doc_id"),
        [(2,)],
    )


def test_filter_returns_valid_rows_unchanged(spark, either_join):
    valid_rows = [
        (doc_id, generate_text(doc_id), "ka", "web") for doc_id in range(30)
    ] + EDGE_CASE_ROWS[5:10]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*valid_rows, (50, generate_text_with_symbols(1)), *EDGE_CASE_ROWS[:5]],
        )
    )
    filtered_df = filter_quality(docs_df, min_peers=10)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df, with_conflicting_columns(make_documents_df(spark, valid_rows))
    )


def test_rules_agree_with_corpus_quality_labels(spark, data_dir):
    evaluated_df = quality_verdicts(spark, data_dir)
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        evaluated_df.select(*COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )
    labelled_df = evaluated_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_trees_learn_xor_and_predictions_match_reference_traversal():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    assert ((model.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse_tree(row, tree_idx):
        node = 0
        while node < 7:
            node = 2 * node + (
                2
                if row[model.features[tree_idx, node]]
                > model.thresholds[tree_idx, node]
                else 1
            )
        return model.leaves[tree_idx, node - 7]

    margins = np.array(
        [
            model.prior + sum(traverse_tree(row, tree_idx) for tree_idx in range(30))
            for row in features[-50:]
        ]
    )
    assert model.predict(features)[-50:] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_classifier_scores_edge_cases_and_ignores_invalid_labels(spark, out):
    rows = [
        (
            doc_id,
            generate_text_with_symbols(doc_id) if doc_id % 2 else generate_text(doc_id),
        )
        for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(60)] + [
        (0, 1),
        (61, None),
        (None, 1),
        (5000, 0),
        (63, 7),
    ]
    features_df = with_quality_features(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    fit_quality_classifier(
        features_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_rows=50,
    ).save(spark, out)
    scores = (
        score_quality(features_df, FlatTrees.load(spark, out))
        .select("doc_id", "text", "score")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 < row.score < 1 for row in scores)
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scores
        if row.doc_id in range(80)
    )
    assert len({row.score for row in scores if not tokenize(row.text)}) == 1


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    labelled_df = quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recalls = (
        labelled_df.filter("held_out")
        .groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.85


def test_empty_inputs(spark):
    empty_df = make_documents_df(spark, [])
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert evaluate_quality(empty_df).isEmpty() and filter_quality(empty_df).isEmpty()
    model = fit_quality_classifier(with_quality_features(empty_df), empty_labels_df)
    assert score_quality(with_quality_features(empty_df), model).isEmpty()
    assert (
        score_quality(
            with_quality_features(make_documents_df(spark, [(1, "a")])), model
        )
        .first()
        .score
        == 0.5
    )


def test_missing_features_are_treated_as_zero(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [None, float("nan")]),
        (4, [0.0] * 13),
        *((doc_id, [5.0]) for doc_id in range(5, 9)),
    ]
    features_df = spark.createDataFrame(rows, "doc_id long, features array<double>")
    model = fit_quality_classifier(
        features_df, features_df.selectExpr("doc_id", "int(doc_id > 4) AS quality")
    )
    scores = dict(score_quality(features_df, model).select("doc_id", "score").collect())
    assert scores[1] == scores[2] == scores[3] == scores[4] < 0.5 < scores[5]
