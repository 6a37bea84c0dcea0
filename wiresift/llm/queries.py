"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wiresift.functions.expressions import aliased_columns
from wiresift.llm.language_id import fit_language_profiles, identify_languages
from wiresift.llm.language_model import train_and_score
from wiresift.llm.mixing import build_mixture_schedule
from wiresift.llm.piece_encoding import encode_pieces, load_tokenizer
from wiresift.llm.pii import find_personal_data
from wiresift.llm.pii_mentions import CARD, EMAIL, IDENTIFIER, IP, PHONE
from wiresift.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    with_quality_features,
)
from wiresift.llm.quality_rules import evaluate_quality
from wiresift.llm.sharding import assign_shards
from wiresift.llm.simhash import group_near_duplicates
from wiresift.llm.top_k_search import quantize_vector, top_inner_products
from wiresift.storage import materialize

GOOD_QUALITY_SCORE = 0.3
VECTOR_SCALE = 64
NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def _read_table(
    spark: SparkSession, data_dir: str, name: str, *wanted: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*wanted)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document hashes to ``fold`` out of ``num_folds``. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles fitted with one of four folds held out."""
    docs = _read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", _in_fold(2, 4))
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    )
    mixture = "array_join(transform(languages, part -> concat(part.lang, ':', round(part.share, 3))), ',')"
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", f"{mixture} AS mixture"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, using boosted trees trained with one of five folds held out."""
    held_out = _in_fold(0, 5)
    features_df = materialize(
        with_quality_features(
            _read_table(spark, data_dir, "documents", "doc_id", "text")
        ).drop("text")
    )
    model = fit_quality_classifier(
        features_df,
        _read_table(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out),
    )
    predicted = (col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(features_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality rule results and underlying counts for every document."""
    evaluated = evaluate_quality(
        _read_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the read schedule for a corpus-sized mixture, with source proportions halfway to uniform in entropy."""
    return build_mixture_schedule(
        _read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII matches, plus all spans, including discovered ones."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    with_spans = find_personal_data(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in (EMAIL, IP, CARD, PHONE)
    }
    base_spans = format_spans(f"filter(spans, s -> s.kind != '{IDENTIFIER}')")
    return with_spans.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({base_spans}, 256)",
            spans=format_spans("spans"),
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of every document under a model trained with one of seven folds held out."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "held_out", _in_fold(2, 7)
    )
    return train_and_score(docs, learn_from=~col("held_out"))[1]


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    return encode_pieces(docs, load_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product, excluding self-matches."""
    embeddings = _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), vectors, NEIGHBOURS
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, using 24 shards balanced by row count."""
    manifest = _read_table(spark, data_dir, "documents", "doc_id", "text").selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {RECORD_HEADER_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    sharded = assign_shards(manifest, NUM_SHARDS, order=manifest.columns)
    return sharded.selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_no",
    )
