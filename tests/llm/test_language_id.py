import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wiresift.errors import InputError
from wiresift.llm.language_id import (
    LanguageProfiles,
    fit_language_profiles,
    identify_languages,
)
from wiresift.llm.queries import document_languages


@pytest.fixture(scope="module")
def profiles(spark, tmp_path_factory):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [(1, None, "xx"), (2, "123", "yy"), (3, "unlabelled", None)]
    fit_language_profiles(make_documents_df(spark, rows)).save(
        spark, path := f"{tmp_path_factory.mktemp('model')}/profiles.npz"
    )
    return LanguageProfiles.load(spark, path)


def predict_languages(spark, profiles, *texts):
    return (
        identify_languages(make_documents_df(spark, list(enumerate(texts))), profiles)
        .orderBy("doc_id")
        .collect()
    )


def test_fits_only_languages_with_alphabetic_text(profiles):
    assert profiles.languages == ["el", "ka", "zw"]
    assert profiles.likelihoods.sum(axis=0, dtype=float) == pytest.approx(1, abs=1e-4)


def test_detects_languages_and_proportions_in_multilingual_text(spark, profiles):
    ka, el, zw = (generate_text(99, 2000, lang).encode() for lang in ("ka", "el", "zw"))
    texts = [
        el[:3000],
        zw[:1000] + b" " + ka[:3000],
        ka[:1000] + b" " + el[:1500] + b" " + zw[:2500],
        ka + b" zwsch",
    ]
    predictions = predict_languages(
        spark, profiles, *(text.decode(errors="ignore") for text in texts)
    )
    assert [row.lang_pred for row in predictions] == ["el", "ka", "zw", "ka"]
    expected = [
        {"el": 1},
        {"ka": 0.75, "zw": 0.25},
        {"zw": 0.5, "el": 0.3, "ka": 0.2},
        {"ka": 1},
    ]
    for row, proportions in zip(predictions, expected):
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_long_text_is_not_truncated(spark, profiles):
    prefix = generate_text(1, 30_000, "el")
    suffix = generate_text(1, 90_000, "zw")
    (prediction,) = predict_languages(spark, profiles, f"{prefix} {suffix}")
    assert (prediction.lang_pred, prediction.score) == (
        "zw",
        pytest.approx(len(suffix.encode()) / len(prediction.text.encode()), 0.02),
    )


def test_handles_edge_case_rows(spark, profiles):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀"), (2, "水")])
    )
    rows = identify_languages(docs, profiles).collect()
    predictions = {
        row.doc_id: (row.lang_pred, row.score, row.languages) for row in rows
    }
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        row.row == "mine" and 0 <= row.score <= 1 for row in rows
    )
    assert all(
        predictions[doc_id] == ("und", 0, []) for doc_id in (9000, 9001, 9002, 1)
    )
    assert predictions[9005][0] == predictions[-7][0] == "ka"
    assert predictions[2][:2] == ("el", pytest.approx(1 / 3))


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    assert (
        predict_languages(
            spark, fit_language_profiles(make_documents_df(spark, [])), "words"
        )[0].lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), profiles).isEmpty()


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(InputError, match="more than 256"):
        fit_language_profiles(
            make_documents_df(
                spark, [(doc_id, "a", str(doc_id)) for doc_id in range(300)]
            )
        )


def test_held_out_accuracy(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    recalls = (
        predictions_df.filter("held_out")
        .groupBy("lang")
        .agg(avg(expr("int(lang = lang_pred)")))
        .collect()
    )
    assert len(recalls) == 4 and min(recall for _, recall in recalls) > 0.95
