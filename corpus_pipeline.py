"""From raw documents to the token ids of a training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
the input columns. See the operator docstrings for how edge cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from wiresift.llm.mixing import mix_sources
from wiresift.llm.piece_encoding import encode_pieces, load_tokenizer
from wiresift.llm.pii import mask_personal_data
from wiresift.llm.quality_rules import filter_quality
from wiresift.llm.simhash import drop_near_duplicates
from wiresift.session import build_session
from wiresift.sources.batch_table import SUCCESS_MARKER_CONF
from wiresift.storage import count_paths, exists, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in each document and update ``n_chars``, if present, where the text changes."""
    return mask_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice produces two rows."""
    return mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its EOS-terminated SentencePiece ``ids`` and the token count ``n_tokens``.

    ``lossless`` indicates whether decoding the ids reproduces the text hashed in ``text_sha256``. Null text is
    treated as empty. Existing columns with these names are overwritten, and any ``decoded`` column is dropped.
    """
    hashed_df = docs.withColumn("text_sha256", sha2(coalesce("text", lit("")), 256))
    encoded_df = encode_pieces(hashed_df, load_tokenizer(), round_trip=True)
    is_lossless = sha2("decoded", 256) == col("text_sha256")
    return encoded_df.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "lossless": is_lossless}
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("pii", mask_identifiers),
    ("mixing", rebalance_sources),
    ("sentencepiece", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``<output_dir>/<stage>/<attempt>``.

    Rerunning with the same directories resumes after the last completed stage. An interrupted stage is retried
    under the next attempt number; nothing is deleted. Use a separate ``output_dir`` for different input documents.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    resuming = True
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        attempt = count_paths(spark, f"{stage_dir}/[0-9]*")
        resuming = resuming and exists(spark, f"{stage_dir}/{attempt}/_SUCCESS")
        if not resuming:
            attempt += 1
            stage(spark, docs, sf_dir).write.option(SUCCESS_MARKER_CONF, True).parquet(
                f"{stage_dir}/{attempt}"
            )
        docs = spark.read.parquet(f"{stage_dir}/{attempt}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    return run_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="where the stages are written; an interrupted run there is continued",
    )
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir, options.output_dir)
