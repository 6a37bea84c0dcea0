import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text
from wiresift.llm.language_model import train_and_score
from wiresift.llm.piece_encoding import encode_pieces, load_tokenizer
from wiresift.llm.pii import find_personal_data
from wiresift.llm.sharding import assign_shards

OPERATORS = {
    "ids": lambda docs: encode_pieces(docs, load_tokenizer()),
    "score": lambda docs: train_and_score(docs, lit(True))[1],
    "spans": find_personal_data,
    "slot": lambda docs: assign_shards(docs, 2),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_handles_duplicate_column_names(spark, result):
    extra_columns = [
        ("note", 1),
        ("note", "two"),
        ("NOTE", 3.0),
        (result, "mine"),
        (result, "mine too"),
    ]
    docs = make_documents_df(spark, [(1, generate_text(1))]).select(
        *(lit(value).alias(name) for name, value in extra_columns), "*"
    )
    actual_df = OPERATORS[result](docs)
    assert (
        actual_df.columns[:4] == ["note", "note", "NOTE", "doc_id"]
        and actual_df.columns.count(result) == 1
    )
    assert [row[:4] for row in actual_df.collect()] == [(1, "two", 3.0, 1)]


def test_handles_input_with_only_text_column(spark):
    text_df = make_documents_df(spark, [(1, "a b a"), (2, None)]).select("text")
    model = load_tokenizer()
    assert_same_rows(
        encode_pieces(text_df, model),
        [(model.encode(text, add_eos=True),) for text in ("a b a", "")],
    )
    scored_df = train_and_score(text_df, lit(True))[1]
    assert "text" not in scored_df.columns
    assert_same_rows(scored_df.select("n_tokens", "train_tokens"), [(4, 5), (1, 5)])
