"""Detect and mask personal data (PII) by bootstrapping from the types that have a recognisable format.

Rule-based matches are the seeds. Their surrounding words become context patterns, which form a corpus-wide bipartite
graph with identifier-like tokens. A pattern is trusted if most of the distinct tokens it matches are known PII.
The other tokens it matches are then classified as PII too, wherever they occur, and contribute to the confidence
of further patterns (Agichtein and Gravano, "Snowball", 2000).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, size, when

from wiresift.functions.expressions import columns, literal, aliased_columns
from wiresift.llm.frames import (
    PARTITION_ID_EXPR,
    ROW_COLUMN,
    unnest_columns,
    document_key,
    nest_columns,
    sanitized_text,
)
from wiresift.llm.pii_mentions import PII_TYPES, Span, find_mentions, merge_spans
from wiresift.llm.screening import left_join_with_bloom_filter
from wiresift.llm.texts import map_text_batches
from wiresift.operators.joins import Lookup
from wiresift.storage import materialize

MENTIONS_SCHEMA = """found array<struct<
    kind: string, start: bigint, end: bigint, value: string, personal: boolean, patterns: array<string>>>"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how aggressively bootstrapping generalises from the seeds.

    A pattern's confidence is the total weight of its PII tokens divided by (token count + ``doubt``), where
    ``doubt`` is a smoothing term. The defaults require at least six distinct seeds. A discovered token's weight is
    ``decay`` times the confidence of its best pattern. ``seeds`` lists additional identifiers known to be PII.
    """

    min_confidence: float = 0.75
    doubt: float = 2.0
    decay: float = 0.95
    iterations: int = 3
    seeds: Iterable[str] = ()


def _extract_mentions(docs: DataFrame, seeds: frozenset[str]) -> DataFrame:
    """Return one row per rule-based match or candidate, storing only a hash of its value."""

    def extract_batch(texts: pa.Array) -> dict[str, list]:
        return {
            "found": [list(find_mentions(text, seeds)) for text in texts.to_pylist()]
        }

    candidate_docs = docs.filter(col("text").rlike("[0-9@]"))
    extracted = candidate_docs.select(
        document_key().alias("key"),
        map_text_batches(extract_batch, MENTIONS_SCHEMA, sanitized_text()).alias(
            "result"
        ),
    )
    mentions = extracted.selectExpr("key", "inline(result.found)")
    return materialize(
        mentions.withColumns(columns(instance="xxhash64(value)")).drop("value")
    )


def _bootstrap(
    mentions: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, Lookup]:
    """Return the trusted patterns and the discovered instances with their ``belief`` scores.

    Edges are deduplicated, so a passage counts as evidence only once however often it is copied.
    """
    edges = materialize(
        mentions.selectExpr(
            "explode(patterns) AS pattern", "instance", "personal"
        ).distinct()
    )
    weight = f"coalesce(double(personal), {settings.decay}D * belief, 0D)"
    pattern_aggs = aliased_columns(
        instances="count(*)",
        confidence=f"round(sum({weight}) / (count(*) + {settings.doubt}D), 9)",
    )
    scored_edges = edges.withColumns(columns(belief="0D"))
    total_belief = 0.0
    for _ in range(max(settings.iterations, 1)):
        trusted = Lookup.of(
            scored_edges.groupBy("pattern")
            .agg(*pattern_aggs)
            .filter(f"confidence >= {settings.min_confidence}")
        )
        matched_candidates = trusted.attach_to(
            edges.filter("personal IS NULL"), ["pattern"], "instance", "inner"
        )
        discovered = Lookup.of(
            matched_candidates.groupBy("instance").agg(
                *aliased_columns(belief="max(confidence)")
            )
        )
        previous_belief = total_belief
        total_belief = discovered.frame.selectExpr("coalesce(sum(belief), 0)").first()[
            0
        ]
        if math.isclose(total_belief, previous_belief):
            break
        scored_edges = discovered.attach_to(edges, ["instance"], "pattern")
    return trusted.frame, discovered


def learn_patterns(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the trusted patterns for review: ``pattern``, ``instances`` (a distinct count) and ``confidence``."""
    return _bootstrap(_extract_mentions(docs, frozenset(settings.seeds)), settings)[0]


def _with_spans(docs: DataFrame, settings: BootstrapConfig) -> DataFrame:
    mentions = _extract_mentions(docs, frozenset(settings.seeds))
    _, discovered = _bootstrap(mentions, settings)
    discovered_mentions = discovered.attach_to(
        mentions.filter("personal IS NULL"), ["instance"], PARTITION_ID_EXPR, "inner"
    )
    pii_mentions = mentions.filter("personal").unionByName(
        discovered_mentions.drop("belief")
    )
    sorted_spans = f"sort_array(collect_set(struct(start, array_position({literal(PII_TYPES)}, kind), kind, end)))"
    spans = pii_mentions.groupBy("key").agg(
        *aliased_columns(
            spans=f"transform({sorted_spans}, s -> struct(s.kind, s.start, s.end))"
        )
    )
    joined = left_join_with_bloom_filter(nest_columns(docs, key=document_key()), spans)
    return joined.withColumns(columns(spans="coalesce(spans, array())"))


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` (in code points) of each PII match in the text.

    The kinds email, ip, card and phone are always reported; discovered values have the kind identifier. Spans are
    sorted by start, then by kind in the order above, and spans of different kinds may overlap. The full text is
    scanned; null and empty texts have no spans. Duplicate rows and rows with a null id each get their own spans.
    An existing ``spans`` column is overwritten, and empty input returns no rows.
    """
    return unnest_columns(_with_spans(docs, settings), "spans")


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in merge_spans([Span(**span) for span in spans]):
        parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = span.end
    return "".join(parts) + text[offset:]


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            _mask_text(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, spans)
        ),
        pa.string(),
    )


def mask_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask. If given, ``length_column`` is updated to the masked text's length.
    Rows without spans (including those with null text) and all other columns are returned unchanged.
    """
    with_spans = _with_spans(docs, settings).withColumn(
        "text", col(f"{ROW_COLUMN}.text")
    )
    has_pii = size("spans") > 0
    masked = arrow_udf(_mask_batch, "string")(
        when(has_pii, sanitized_text()).otherwise(""), "spans"
    )
    text = when(has_pii, masked).otherwise(col("text"))
    row = col(ROW_COLUMN).withField("text", text)
    if length_column:
        row = row.withField(
            length_column,
            when(has_pii, length(masked)).otherwise(col(ROW_COLUMN)[length_column]),
        )
    return unnest_columns(with_spans.withColumn(ROW_COLUMN, row))
