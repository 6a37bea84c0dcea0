import hashlib
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from wiresift.errors import InputError
from wiresift.llm.chunk_table import ChunkTable
from wiresift.llm.frames import nest_columns_without_text
from wiresift.llm.piece_encoding import (
    decode_pieces,
    encode_pieces,
    load_tokenizer,
    validate_word_boundaries,
)
from wiresift.llm.queries import piece_digests
from wiresift.llm.texts import split_words


@pytest.fixture(scope="module")
def model():
    return load_tokenizer()


@pytest.fixture
def split():
    def split_into_words(texts):
        words, doc_indices = split_words(texts)
        return words, np.bincount(doc_indices, minlength=len(texts))

    return split_into_words


@pytest.mark.parametrize("block_bytes", [2000, 1 << 25])
def test_ids_and_decoded_texts_match_sentencepiece(spark, model, block_bytes):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "a",
        "the",
        "é",
        "水",
        "😀",
        "▀",
        "</s>",
        "1",
        "�",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for doc_id in range(600)
    ] + EDGE_CASE_ROWS
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)),
        model,
        block_bytes=block_bytes,
    )
    expected_ids = [model.encode(row[1] or "", add_eos=True) for row in rows]
    expected = [
        (row[0], "mine", ids, model.decode(ids)) for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "block", "ids", decode_pieces("ids", model)),
        expected,
    )


def test_handles_empty_input_and_empty_texts(spark, model):
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []
    encoded_df = encode_pieces(
        make_documents_df(spark, [(1, None), (2, "")]), model, add_end=False
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode_pieces("ids", model)),
        [(1, [], ""), (2, [], "")],
    )


def test_decode_handles_null_arrays_and_elements(spark, model):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, *model.encode("a b"), 2])], "doc_id int, ids array<int>"
    )
    assert_same_rows(
        ids_df.select("doc_id", decode_pieces("ids", model)), [(1, None), (2, "a b")]
    )


def test_each_distinct_chunk_is_evaluated_once_across_blocks_and_buckets(
    spark, setting, split
):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(60)]
    evaluated_count = spark.sparkContext.accumulator(0)

    def counting_identity(chunks):
        evaluated_count.add(len(chunks))
        return chunks

    def to_word_lists(values, lengths):
        return {
            "words": pa.ListArray.from_arrays(
                np.append(0, lengths.cumsum()), values.cast(pa.string())
            )
        }

    chunk_table = ChunkTable.of(
        nest_columns_without_text(make_documents_df(spark, rows), counted=lit(True)),
        split,
        5000,
    )
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        joined_df = replace(chunk_table, buckets=5).join_back(
            counting_identity, to_word_lists, "words array<string>"
        )
        assert_same_rows(
            joined_df.select("row.doc_id", "words"),
            [(doc_id, tokenize(text)) for doc_id, text in rows],
        )
    assert chunk_table.blocks.count() > 5 and evaluated_count.value == len(
        {word for _, text in rows for word in tokenize(text)}
    )


def test_bucket_count_scales_with_vocabulary_size_not_word_count(spark, setting, split):
    def build_chunk_table(num_distinct_texts):
        texts = [
            " ".join(
                f"w{doc_id % num_distinct_texts}x{position}" for position in range(100)
            )
            for doc_id in range(60)
        ]
        docs = nest_columns_without_text(
            make_documents_df(spark, list(enumerate(texts))), counted=lit(True)
        )
        return ChunkTable.of(docs, split, block_bytes=2000, max_bucket_chunks=500)

    with setting("spark.sql.shuffle.partitions", "1"):
        large_vocab_table = build_chunk_table(60)
        small_vocab_table = build_chunk_table(4)
    partition_sizes = [
        row["count"]
        for row in large_vocab_table.counts()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 6000
        and max(partition_sizes) < 650
        and small_vocab_table.buckets == 1
    )


def test_rejects_pieces_that_cross_word_boundaries():
    validate_word_boundaries(["▁", "▁▁▁", "▁of", "of"])
    with pytest.raises(InputError, match="cross white space"):
        validate_word_boundaries(["▁of▁the"])


def test_full_dataset_digests_match_sentencepiece(spark, data_dir, model):
    def compute_digests(row):
        ids = model.encode(row.text, add_eos=True)
        texts = " ".join(map(str, ids)), model.decode(ids)
        return (
            row.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert_same_rows(piece_digests(spark, data_dir), map(compute_digests, rows))
