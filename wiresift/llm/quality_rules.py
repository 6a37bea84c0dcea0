"""Quality rules whose thresholds adapt to each language and source.

Each metric's distribution is stored as a sketch of counts in logarithmic buckets (Masson, Rim and Lee, "DDSketch",
2019). Sketches merge by addition, so they are independent of partitioning and roll up from source to language to
corpus level. A document fails a rule if its metric lies far outside the quartiles of its peer group.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wiresift.functions.expressions import (
    array,
    columns,
    literal,
    aliased_columns,
    safe_divide,
    struct,
)
from wiresift.llm.frames import PARTITION_ID_EXPR, unnest_columns, nest_columns
from wiresift.llm.text_statistics import STATISTICS, text_statistics
from wiresift.operators.joins import join_lookup
from wiresift.storage import materialize


@dataclass(frozen=True)
class Rule:
    """An outlier rule that rejects unusually high values of a metric and, if ``two_sided``, unusually low ones.

    ``least_spread`` is a floor on the interquartile range for low-variance groups, e.g. when no text has a symbol.
    """

    measure: str
    least_spread: float
    two_sided: bool = False


# The constants added to the denominators smooth the ratios, so one repeated line in a short text does not inflate them.
RULES = {
    "word_length": Rule(safe_divide("word_chars", "n_words"), 0.5, two_sided=True),
    "symbols": Rule(safe_divide("n_symbols", "n_words"), 0.025),
    "capitals": Rule(safe_divide("n_capitals", "word_chars"), 0.075),
    "punctuation": Rule(safe_divide("n_punctuation", "word_chars"), 0.04),
    "duplicate_lines": Rule(safe_divide("n_dup_lines", "n_lines + 2"), 0.1),
    "repeated_words": Rule(safe_divide("n_repeat_words", "n_words + 25"), 0.1),
}
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
IQR_MULTIPLIER = 4.0
MIN_PEER_GROUP_SIZE = 100

# Each bucket is 2% wider than the previous one; values well below BUCKET_UNIT fall into the first bucket.
BUCKET_UNIT = 1e-3
BUCKET_GROWTH = math.log(1.02)


def _compute_statistics(docs: DataFrame) -> DataFrame:
    """Compute per-document statistics. Peer group keys are wrapped in structs to make joins on them null-safe."""
    lang, source = (col(name).cast("string").alias(name) for name in ("lang", "source"))
    nested = nest_columns(
        docs,
        language=F.struct(lang),
        peers=F.struct(lang, source),
        counts=text_statistics(),
    )
    return (
        nested.select("*", "counts.*")
        .drop("counts")
        .withColumns(columns(base_failed=BASE_FAILED))
    )


def _build_sketch(stats: DataFrame) -> DataFrame:
    buckets = array(
        f"int(round(log1p({rule.measure} / {BUCKET_UNIT}) / {BUCKET_GROWTH}))"
        for rule in RULES.values()
    )
    bucketed = stats.filter("NOT base_failed").selectExpr(
        "peers.*", f"posexplode({buckets}) AS (rule, bucket)"
    )
    return bucketed.groupBy("lang", "source", "rule", "bucket").agg(
        *aliased_columns(documents="count(*)")
    )


def sketch_quality(docs: DataFrame) -> DataFrame:
    """Build a quantile sketch of the documents that pass the base rules: ``lang, source, rule, bucket, documents``."""
    return _build_sketch(_compute_statistics(docs))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several document batches by summing their bucket counts."""
    rows = reduce(DataFrame.unionByName, sketches)
    return rows.groupBy("lang", "source", "rule", "bucket").agg(
        *aliased_columns(documents="sum(documents)")
    )


def _outlier_bounds_expr(rule_index: int, rule: Rule, iqr_multiplier: float) -> str:
    """Build an aggregate over sketch rows for a rule's lower and upper bounds. Its state is one count per bucket."""
    quartiles = f"percentile(if(rule = {rule_index}, bucket, NULL), array(0.25, 0.75), documents)"
    q1, q3 = (
        f"expm1({quartiles}[{index}] * {BUCKET_GROWTH}) * {BUCKET_UNIT}"
        for index in (0, 1)
    )
    margin = f"{iqr_multiplier} * greatest({q3} - {q1}, {rule.least_spread})"
    return struct(
        low=f"{q1} - {margin}" if rule.two_sided else "0D", high=f"{q3} + {margin}"
    )


def _apply_rules(
    stats: DataFrame, sketch: DataFrame, iqr_multiplier: float, min_peers: int
) -> DataFrame:
    bounds_expr = struct(
        **{
            name: _outlier_bounds_expr(rule_index, rule, iqr_multiplier)
            for rule_index, (name, rule) in enumerate(RULES.items())
        }
    )
    group_bounds = sketch.rollup("lang", "source").agg(
        *aliased_columns(
            level="grouping_id()",
            size=f"sum(documents) div {len(RULES)}",
            fences=bounds_expr,
        )
    )
    group_bounds = materialize(group_bounds.filter(f"size >= {min_peers} OR level = 3"))
    peer_bounds = group_bounds.filter("level = 0").selectExpr(
        "struct(lang, source) AS peers", "fences AS of_peers"
    )
    language_bounds = group_bounds.filter("level = 1").selectExpr(
        "struct(lang) AS language", "fences AS of_language"
    )
    corpus_bounds_expr = "NULL"
    if corpus_row := group_bounds.filter("level = 3").first():
        bounds = [
            struct(low=literal(low), high=literal(high))
            for low, high in corpus_row.fences
        ]
        corpus_bounds_expr = struct(**dict(zip(RULES, bounds)))

    joined = join_lookup(
        join_lookup(stats, peer_bounds, ["peers"], PARTITION_ID_EXPR),
        language_bounds,
        ["language"],
        PARTITION_ID_EXPR,
    )
    violations = array(
        f"if({rule.measure} NOT BETWEEN fences.{name}.low AND fences.{name}.high, '{name}', NULL)"
        for name, rule in RULES.items()
    )
    return (
        joined.withColumns(
            columns(fences=f"coalesce(of_peers, of_language, {corpus_bounds_expr})")
        )
        .withColumns(
            columns(
                failed_rules=f"if(base_failed, array('base'), array_compact({violations}))"
            )
        )
        .withColumns(columns(kept="size(failed_rules) = 0"))
    )


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_peers: int = MIN_PEER_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``failed_rules`` and ``kept`` for each input row.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or over 50% repetition.
    Other texts are kept unless a metric lies more than ``iqr_multiplier`` interquartile ranges outside the peer
    group's quartiles; bounds are inclusive. Peers are grouped by ``lang`` and ``source``, with null treated as a
    regular value. Groups smaller than ``min_peers`` fall back to language-level, then corpus-level thresholds.
    Duplicate rows are each counted and get the same result. Each text is read once, in full. Other columns are
    ignored, and empty input returns no rows.
    """
    stats = _compute_statistics(docs.select("doc_id", "text", "lang", "source"))
    stats = materialize(stats.withColumns(columns(row="struct(row.doc_id)")))
    evaluated = _apply_rules(stats, _build_sketch(stats), iqr_multiplier, min_peers)
    return unnest_columns(evaluated, *STATISTICS, "base_failed", "failed_rules", "kept")


def filter_quality(
    docs: DataFrame,
    sketch: DataFrame | None = None,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_peers: int = MIN_PEER_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged.

    Thresholds come from ``sketch`` if given, otherwise from a first pass over ``docs``. Statistics are recomputed
    rather than materialized, and texts are not shuffled as long as the thresholds are small enough to broadcast.
    """
    sketch = sketch_quality(docs) if sketch is None else sketch
    return unnest_columns(
        _apply_rules(
            _compute_statistics(docs), sketch, iqr_multiplier, min_peers
        ).filter("kept")
    )
