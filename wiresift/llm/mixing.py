"""Temperature sampling: flatten the token distribution across sources and sample a token budget by the new weights.

A source's weight is its token count raised to an exponent from 0 (uniform) to 1 (proportional). Its documents are
hashed into blocks, and each epoch reads the blocks in a new random order until the source's quota is reached. The
sampling plan stores only one row per source, with the cutoff of its final epoch. That row determines how often
each document is sampled, so texts are neither sorted nor grouped by source.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from wiresift.errors import InputError
from wiresift.functions.expressions import (
    columns,
    literal,
    aliased_columns,
    safe_divide,
)
from wiresift.llm.frames import (
    PARTITION_ID_EXPR,
    unnest_columns,
    document_key,
    nest_columns,
)
from wiresift.llm.texts import WORD_PATTERN
from wiresift.operators.joins import Lookup, join_lookup
from wiresift.operators.ordering import number_rows, running_totals
from wiresift.operators.sampling import SEED, uniform_by_key
from wiresift.storage import materialize

BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target mixture.

    The weights target an entropy of ``entropy_bits`` or, if unset, close the fraction ``flattening`` of the gap
    between the observed and uniform entropies. ``max_epochs`` takes precedence and caps how often a source is
    repeated. ``budget`` is in tokens and defaults to the corpus size.
    """

    flattening: float = 0.5
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 16_384
    seed: int = SEED


def _bisect(
    predicate: Callable[[float], bool], fallback: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies a monotone predicate, or ``fallback`` if none does."""
    if predicate(target):
        return target
    for _ in range(BISECTION_ITERATIONS):
        midpoint = (fallback + target) / 2
        fallback, target = (
            (midpoint, target) if predicate(midpoint) else (fallback, midpoint)
        )
    return fallback


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Find the exponent that meets the target, where ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""
    if budget > target.max_epochs * (source_counts @ sizes):
        raise InputError(
            f"{budget} tokens are more than {target.max_epochs} epochs of the corpus."
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1.0) + target.flattening * (
            entropy(0.0) - entropy(1.0)
        )
    entropy_exponent = _bisect(
        lambda exponent: entropy(exponent) >= target_entropy, 0.0, 1.0
    )
    return _bisect(
        lambda exponent: (budget * weights(exponent) / sizes).max()
        <= target.max_epochs,
        1.0,
        entropy_exponent,
    )


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Nest each row and add ``origin`` (a null-safe source join key), ``ticket`` (a seeded hash) and ``n_tokens``."""
    return nest_columns(
        docs,
        origin=struct(col("source").cast("string").alias("source")),
        ticket=xxhash64(lit(seed), document_key()),
        n_tokens=coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        ),
    )


def _block_shuffle_key(epoch_expr: str, seed: int) -> str:
    """Return a SQL expression for a pseudorandom sort key from 0 to 1 that permutes the blocks within an epoch."""
    return uniform_by_key(f"origin, {epoch_expr}, block", seed, "block order")


def _compute_quotas(token_counts_df: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each non-empty source's weight, block count, full epochs and remaining tokens for a partial epoch."""
    sources_df = materialize(
        token_counts_df.groupBy("origin")
        .agg(*aliased_columns(tokens="sum(n_tokens)"))
        .filter("tokens > 0")
    )
    # Safe to collect: distinct sizes sum to at most the corpus size n, so there are fewer than sqrt(2n) of them.
    size_histogram = sources_df.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes = size_histogram["tokens"].to_numpy()
    source_counts = size_histogram["count"].to_numpy()
    budget = int(source_counts @ sizes) if target.budget is None else target.budget
    exponent = (
        solve_exponent(sizes, source_counts, budget, target) if len(sizes) else 1.0
    )
    weight_expr = safe_divide(
        f"pow(tokens, {literal(exponent)})",
        literal(float(source_counts @ sizes**exponent)),
    )
    # The epsilon prevents floating-point error from flooring an integer quota one token too low.
    quota_expr = f"floor({weight_expr} * {budget} * (1 + 1e-13D))"
    return sources_df.select(
        "origin",
        "tokens",
        *aliased_columns(
            exponent=literal(exponent),
            weight=weight_expr,
            blocks=f"ceil(tokens / {target.block_tokens})",
        ),
        *aliased_columns(
            whole_epochs=f"{quota_expr} div tokens", rest=f"{quota_expr} % tokens"
        ),
    )


def _build_sampling_plan(token_counts_df: DataFrame, target: MixTarget) -> DataFrame:
    """Return the quotas with a ``stop`` cutoff: the final epoch's first ``(turn, block, ticket)`` over the quota.

    Duplicate rows share a ``ticket``; ``stop_copies`` is the number of duplicates at the cutoff that still fit.
    """
    quota_lookup = Lookup.of(_compute_quotas(token_counts_df, target))
    assigned_df = quota_lookup.attach_to(
        token_counts_df, ["origin"], PARTITION_ID_EXPR, "inner"
    ).withColumns(columns(block="pmod(ticket, blocks)"))
    blocks_df = assigned_df.groupBy("origin", "whole_epochs", "rest", "block").agg(
        *aliased_columns(amount="sum(n_tokens)")
    )
    blocks_df = blocks_df.selectExpr(
        "origin",
        f"{_block_shuffle_key('whole_epochs', target.seed)} AS turn",
        "block",
        "amount",
        "rest",
    )
    # A trailing sentinel row subtracts each source's tokens, so one global running total resets between sources.
    sentinels_df = quota_lookup.frame.selectExpr(
        "origin", "1D AS turn", "0L AS block", "-tokens AS amount", "rest"
    )
    block_totals_df, _ = running_totals(
        blocks_df.union(sentinels_df), ["origin", "turn", "block"], spent="amount"
    )
    cutoff_blocks_df = block_totals_df.filter("spent - amount <= rest AND rest < spent")
    cutoff_blocks_df = cutoff_blocks_df.selectExpr(
        "origin", "block", "turn", "rest - (spent - amount) AS room"
    )

    candidates_df = join_lookup(
        assigned_df, cutoff_blocks_df, ["origin", "block"], PARTITION_ID_EXPR, "inner"
    )
    size_aggs = aliased_columns(
        amount="sum(n_tokens)", each="greatest(max(n_tokens), 1)"
    )
    doc_sizes_df = candidates_df.groupBy(
        "origin", "turn", "block", "room", "ticket"
    ).agg(*size_aggs)
    cumulative_df = doc_sizes_df.withColumns(
        columns(filled="sum(amount) OVER (PARTITION BY origin ORDER BY ticket)")
    )
    cutoff_aggs = aliased_columns(
        stop="min(struct(turn, block, ticket))",
        stop_copies="max((room - (filled - amount)) div each)",
    )
    return quota_lookup.frame.join(
        cumulative_df.filter("filled > room").groupBy("origin").agg(*cutoff_aggs),
        "origin",
    )


def _sample_rows(keyed_df: DataFrame, plan_df: DataFrame, seed: int) -> DataFrame:
    """Return each row once per time it is sampled, with its ``epoch``, ``block`` and block sort key ``turn``."""
    plan_lookup = Lookup.of(plan_df)
    joined_df = plan_lookup.attach_to(keyed_df, ["origin"], PARTITION_ID_EXPR, "inner")
    exploded_df = joined_df.selectExpr(
        "*",
        "pmod(ticket, blocks) AS block",
        "explode(sequence(0L, whole_epochs)) AS epoch",
    )
    exploded_df = exploded_df.withColumns(
        columns(turn=_block_shuffle_key("epoch", seed))
    )
    before_cutoff_df = exploded_df.filter(
        "epoch < whole_epochs OR rest > 0 AND struct(turn, block, ticket) < stop"
    )
    if plan_lookup.frame.filter("stop_copies > 0").isEmpty():
        return before_cutoff_df
    at_cutoff_df = exploded_df.filter(
        "stop_copies > 0 AND epoch = whole_epochs AND ticket = stop.ticket"
    )
    duplicates_df = number_rows(
        at_cutoff_df.withColumns(columns(salt=PARTITION_ID_EXPR)),
        ["salt"],
        "copy_no",
        per=["origin"],
    )
    return before_cutoff_df.union(
        duplicates_df.filter("copy_no <= stop_copies").select(*exploded_df.columns)
    )


def mix_sources(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Resample rows to match the target mixture. Each row appears zero or more times, with its columns unchanged.

    Tokens are the words of the full text. A source never exceeds its quota and falls short by less than the length
    of the next document; documents are never truncated. Null is treated as a separate source. Null and empty texts
    count as zero tokens and are sampled with their block; sources with no tokens are dropped. Rows with the same
    id and text are sampled consecutively, and if the quota ends among them, an arbitrary subset is kept. Sources
    of equal size get equal weights. The sampled ids and texts depend on the seed but not on the partitioning.
    Empty input returns no rows.
    """
    keyed_df = _with_sampling_keys(docs, target.seed)
    plan_df = _build_sampling_plan(
        materialize(keyed_df.select("origin", "ticket", "n_tokens")), target
    )
    return unnest_columns(_sample_rows(keyed_df, plan_df, target.seed))


def build_mixture_schedule(
    docs: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Return the read order of the rows sampled by ``mix_sources``, without the texts.

    The output has ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``, a consecutive zero-based ``position``,
    the source's ``weight`` and the ``exponent``. Blocks stay contiguous, and each source's blocks are interleaved
    across the whole schedule.
    """
    keyed_df = _with_sampling_keys(docs.select("doc_id", "source", "text"), target.seed)
    token_counts_df = materialize(
        keyed_df.withColumns(columns(row="struct(row.doc_id, row.source)"))
    )
    progress_expr = safe_divide(
        "epoch + turn", "whole_epochs + if(rest > 0, stop.turn, 0)"
    )
    output_columns = ["n_tokens", "epoch", "block", "weight", "exponent"]
    sampled_df = _sample_rows(
        token_counts_df, _build_sampling_plan(token_counts_df, target), target.seed
    ).select("row", "ticket", *output_columns, *aliased_columns(at=progress_expr))
    return unnest_columns(
        number_rows(sampled_df, ["at", "row.source", "ticket"], "position", start=0),
        "position",
        *output_columns,
    )
