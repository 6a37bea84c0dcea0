"""Streaming similarity matching of new payloads against all previously stored payloads."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiresift.functions.expressions import columns
from wiresift.operators import similarity
from wiresift.operators.joins import join_lookup
from wiresift.operators.similarity import MIN_SIMILARITY
from wiresift.sources import sensor_log
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.files import Source
from wiresift.sources.tables import BATCH_BYTES
from wiresift.storage import materialize
from wiresift.streaming.runner import start_batches

STORE_SCHEMA = (
    "line_id bigint, digest string, payload string, shingles array<bigint>, size bigint"
)
MATCH_SCHEMA = (
    "line_id bigint, matches bigint, best_line_id bigint, best_similarity double"
)


def _matches_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/matches", MATCH_SCHEMA)


def _match_batch(
    output_dir: str, threshold: float, batch: DataFrame, batch_no: int
) -> None:
    payload_table = BatchTable(
        batch.sparkSession, f"{output_dir}/payloads", STORE_SCHEMA
    )
    batch_payloads = similarity.distinct_payloads(
        sensor_log.extract_payloads(sensor_log.with_line_ids(batch, batch_no))
    )
    batch_payloads = batch_payloads.drop("copies").withColumns(
        columns(digest="sha2(payload, 256)")
    )
    existing_payloads = None
    if batch_no:
        batch_payloads = materialize(batch_payloads)
        existing_payloads = payload_table.read(before=batch_no)
        # Scan the payload table for the batch's digests only, to avoid shuffling the whole table.
        existing_digests = join_lookup(
            existing_payloads.select("digest"),
            batch_payloads.select("digest"),
            ["digest"],
            "digest",
            "semi",
        )
        batch_payloads = batch_payloads.join(existing_digests, "digest", "anti")
    payload_table.write(similarity.with_shingles(batch_payloads), batch_no)
    new_payloads = payload_table.read_batch(batch_no)
    if existing_payloads is not None:
        # Prune by size: a shingle set much smaller or larger than all new ones cannot meet the similarity threshold.
        min_size, max_size = new_payloads.selectExpr(
            "coalesce(min(size), 0)", "coalesce(max(size), 0)"
        ).first()
        existing_payloads = existing_payloads.filter(
            f"size BETWEEN {math.floor(min_size * threshold)} AND {math.ceil(max_size / threshold)}"
        )
    summaries = similarity.summarize_matches(
        new_payloads,
        similarity.similar_pairs(new_payloads, threshold, existing_payloads),
    )
    _matches_table(batch.sparkSession, output_dir).write(summaries, batch_no)
    payload_table.compact(batch_no, order=["size"])


def stream_payloads(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    threshold: float = MIN_SIMILARITY,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream new payloads from a log into ``payloads`` and summarize their earlier near-duplicates in ``matches``."""
    lines = sensor_log.read_log_stream(spark, log, batch_bytes)
    return start_batches(
        lines, partial(_match_batch, output_dir, threshold), output_dir, interval
    )


def payload_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the match summary for each distinct payload processed so far."""
    return _matches_table(spark, output_dir).read()
