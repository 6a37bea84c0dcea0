import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wiresift.llm.piece_encoding import decode_pieces, load_tokenizer


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_documents(rows):
        docs_df = with_conflicting_columns(
            make_documents_df(spark, rows).selectExpr(
                "*", "bigint(length(text)) AS n_chars"
            )
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write_documents


def test_pipeline_applies_every_stage(spark, folder_of):
    large_source_rows = [
        (doc_id, generate_text(100 + doc_id), "ka", "large")
        for doc_id in range(100, 200)
    ]
    # The email address is synthetic.
    web_texts = [
        generate_text(11, 900),
        generate_text(11, 900),
        generate_text(11, 900) + " more",
        generate_text(12) + " to a@example.org",
        "too short",
    ]
    web_texts.append(generate_text(13).replace(" ", "### "))
    rows = [
        *large_source_rows,
        *((doc_id, text, "ka", "web") for doc_id, text in enumerate(web_texts)),
        *EDGE_CASE_ROWS[:11],
    ]
    result = (
        corpus_pipeline.run(spark, folder_of(rows))
        .withColumn("text", decode_pieces("ids", load_tokenizer()))
        .collect()
    )

    web_rows = [row for row in result if row.source == "web"]
    expected = {
        (0, web_texts[0]),
        (3, generate_text(12) + " to [EMAIL]"),
        *(row[:2] for row in EDGE_CASE_ROWS[5:10]),
    }
    assert {(row.doc_id, row.text) for row in web_rows} == expected
    assert len(web_rows) > len(expected) and 50 < len(result) - len(web_rows) < len(
        large_source_rows
    )
    assert all(
        row.n_chars == len(row.text)
        and row.n_tokens == len(row.ids)
        and row.key == "mine"
        for row in result
    )


def test_empty_corpus_returns_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []


def test_encoding_flags_lossy_round_trips(spark):
    docs_df = make_documents_df(
        spark, [(1, "plain  words\n😀"), (2, None), (3, "a marker▁reads as a space")]
    )
    encoded_df = corpus_pipeline.encode_documents(spark, docs_df, "")
    assert_same_rows(
        encoded_df.select("doc_id", "lossless"), [(1, True), (2, True), (3, False)]
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder_of, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(condition)
            return docs_df.filter(condition)

        return stage

    stages = [
        ("first", make_filter_stage("doc_id > 1")),
        ("second", make_filter_stage("doc_id < 3")),
    ]
    data_dir = folder_of([(1, "a"), (2, "b"), (3, "c")])
    output_dir = tmp_path / "out"
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:1])
    corpus_pipeline.run_pipeline(spark, data_dir, str(output_dir))
    # Simulate a partially written file left by an interrupted stage.
    partial_file = output_dir / "second" / "1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("torn")

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    for _ in range(2):
        assert [
            row.doc_id
            for row in corpus_pipeline.run_pipeline(
                spark, data_dir, str(output_dir)
            ).collect()
        ] == [2]
    assert stage_calls == ["doc_id > 1", "doc_id < 3"] and partial_file.exists()
