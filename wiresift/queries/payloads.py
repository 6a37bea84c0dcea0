"""Queries over the file and request payloads in the sensor log."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators import similarity
from wiresift.plans.payloads import ingest_payloads, match_payload_hashes
from wiresift.sources.sensor_log import extract_payloads
from wiresift.sources.tables import read_table
from wiresift.storage import new_scratch_path


def _read_shingled_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.with_shingles(
        similarity.distinct_payloads(
            extract_payloads(read_table(spark, data_dir, "sensor_log"))
        )
    )


def payload_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full log into a new payload store and return its contents."""
    return ingest_payloads(
        spark,
        read_table(spark, data_dir, "sensor_log"),
        new_scratch_path(spark, "payload-store"),
    )


def payload_fuzzy_hash_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distinct payload's piecewise fuzzy hash and rank earlier matches scoring above 0, best first."""
    return match_payload_hashes(
        spark,
        read_table(spark, data_dir, "sensor_log"),
        new_scratch_path(spark, "payload-hashes"),
    )


def payload_similarity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct payload to all earlier ones with a Jaccard similarity of at least 0.5, best first."""
    return similarity.rank_matches(
        similarity.similar_pairs(_read_shingled_payloads(spark, data_dir))
    )


def payload_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload pairs with a Jaccard similarity of at least 0.5 using MinHash, which may miss a few pairs."""
    return similarity.likely_similar_pairs(_read_shingled_payloads(spark, data_dir))
