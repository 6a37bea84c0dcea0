"""Join sensor alerts to flows, either by flow ID or by endpoints and time window.

On a hot endpoint pair, both the flow count and the alerts per flow window grow with traffic, so a plain range
join produces a quadratic number of rows. To avoid this, the pair's alerts are pre-aggregated into hierarchical
time buckets (cells), each level 32 times as wide as the one below, and each flow joins to the few cells that
exactly cover its window. All other pairs have at most 32 alerts and need only the finest level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wiresift.functions.expressions import (
    array,
    columns,
    literal,
    aliased_columns,
    inline_structs,
    struct,
)
from wiresift.functions.network import ENDPOINT_PAIR, HAS_ENDPOINTS, protocol_number
from wiresift.operators.joins import Lookup, join_lookup
from wiresift.storage import materialize

WINDOW_MS = 5000
TEXTS_PER_FLOW = 5
TEXT_SEPARATOR = " | "

# Maps each alert field that can be collected per flow to its output column.
TEXT_LISTS = {"signature": "alert_signatures", "category": "alert_categories"}

PAIR_KEY = ["protocol", *ENDPOINT_PAIR]

# The leading hash is redundant in the key, but lets sorts compare one number instead of several strings.
BLOCK_KEY = ["block_hash", *PAIR_KEY, "level", "block"]
BLOCK_HASH = f"xxhash64({', '.join(BLOCK_KEY[1:])}) AS block_hash"
FANOUT_BITS = 5
FANOUT = 1 << FANOUT_BITS

# Larger than any valid timestamp, but small enough to avoid arithmetic overflow.
TIME_BOUND_MS = 1 << 60


def attach_alerts_by_id(
    flows: DataFrame, alerts: DataFrame, key: str = "line_id"
) -> DataFrame:
    """Add the count, severities and sorted distinct signatures of the alerts matching each flow's ``flow_id``.

    Severity 1 is the most severe, so ``worst_severity`` is the minimum and ``max_alert_severity`` the maximum.
    """
    signatures = f"array_join(sort_array(collect_set(nullif(signature, ''))), {literal(TEXT_SEPARATOR)})"
    aggregations = aliased_columns(
        alert_count="count(*)",
        max_alert_severity="max(severity)",
        worst_severity="min(severity)",
        alert_signatures=signatures,
    )
    summaries = (
        alerts.filter("flow_id IS NOT NULL").groupBy("flow_id").agg(*aggregations)
    )
    return _with_defaults(
        join_lookup(flows, summaries, ["flow_id"], key), ["alert_signatures"]
    )


def _with_defaults(flows: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    text_defaults = {name: f"coalesce({name}, '')" for name in text_cols}
    return flows.withColumns(
        columns(
            alert_count="coalesce(alert_count, 0)",
            has_alert="alert_count IS NOT NULL",
            **text_defaults,
        )
    )


def _with_alert_ticks(alerts: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Key alerts by endpoint pair and ``tick``.

    Window bounds are whole milliseconds, which map to even ticks. Odd ticks represent all times in between.
    """
    keyed = alerts.select(
        *aliased_columns(
            protocol=protocol_number("proto"),
            **ENDPOINT_PAIR,
            micros="unix_micros(alert_ts)",
        ),
        "severity",
        *texts,
    )
    materialized = materialize(
        keyed.selectExpr("*", "monotonically_increasing_id() AS alert_no")
    )
    tick = "(micros - pmod(micros, 1000)) div 500 + int(pmod(micros, 1000) > 0)"
    return materialized.dropna(subset=[*PAIR_KEY, "micros"]).withColumns(
        columns(tick=tick)
    )


def _find_hot_pairs(alerts: DataFrame) -> Lookup:
    """Return each hot pair's first tick, its span in ticks and the number of levels needed to cover that span."""
    spans = alerts.groupBy(*PAIR_KEY).agg(
        *aliased_columns(
            alerts="count(*)", base="min(tick)", span="max(tick) - min(tick) + 1"
        )
    )
    levels = aliased_columns(levels=f"int(ceil(length(bin(span)) / {FANOUT_BITS}))")
    return Lookup.of(
        spans.filter(f"alerts > {FANOUT}").select(*PAIR_KEY, "base", "span", *levels)
    )


def _aggregate_alert_cells(alerts: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Aggregate the count, maximum severity and earliest distinct texts per cell. A block has at most 32 cells."""
    cell_key = [*BLOCK_KEY, "cell"]
    bucketed = (
        alerts.selectExpr("*", "explode(sequence(0, coalesce(levels, 1) - 1)) AS level")
        .withColumns(
            columns(cell=f"shiftright(tick - coalesce(base, 0), {FANOUT_BITS} * level)")
        )
        .withColumns(
            columns(block=f"if(base IS NULL, 0, shiftright(cell, {FANOUT_BITS}))")
        )
        .selectExpr("*", BLOCK_HASH)
    )
    if not texts:
        return bucketed.groupBy(*cell_key).agg(
            *aliased_columns(alerts="count(*)", severity="max(severity)")
        )
    unpivot_expr = inline_structs(
        struct(kind=literal(field), text=f"nullif({field}, '')") for field in texts
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(cell_key)}, kind ORDER BY text IS NULL, micros, text)"
    earliest_texts = {
        field: f"collect_list(struct(micros, text)) FILTER (WHERE kind = '{field}' AND is_early)"
        for field in texts
    }
    return (
        bucketed.selectExpr(*cell_key, "micros", "severity", unpivot_expr)
        .groupBy(*cell_key, "kind", "text")
        .agg(
            *aliased_columns(
                alerts="count(*)", severity="max(severity)", micros="min(micros)"
            )
        )
        .withColumns(
            columns(is_early=f"text IS NOT NULL AND {rank} <= {TEXTS_PER_FLOW}")
        )
        .groupBy(*cell_key)
        .agg(
            *aliased_columns(
                alerts=f"sum(alerts) div {len(texts)}",
                severity="max(severity)",
                **earliest_texts,
            )
        )
    )


def _window_tiles() -> str:
    """Build SQL that splits ticks ``[start, stop)`` into cell ranges: at most two per level, each in one block."""
    first_cell = f"-shiftright(-start, {FANOUT_BITS} * level)"
    end_cell = f"shiftright(stop, {FANOUT_BITS} * level)"
    full_blocks_start = f"(-shiftright(-start, {FANOUT_BITS} * (level + 1)) * {FANOUT})"
    full_blocks_end = f"greatest(shiftright(stop, {FANOUT_BITS} * (level + 1)) * {FANOUT}, {full_blocks_start})"
    cell_ranges = [
        (first_cell, f"least({end_cell}, {full_blocks_start})"),
        (full_blocks_end, end_cell),
    ]
    tiles = array(
        struct(
            level="level",
            block=f"shiftright({low}, {FANOUT_BITS})",
            first_cell=low,
            end_cell=high,
        )
        for low, high in cell_ranges
    )
    single_tile = array(
        [struct(level="0", block="0L", first_cell="start", end_cell="stop")]
    )
    return f"inline(if(base IS NULL, {single_tile}, flatten(transform(sequence(0, levels - 1), level -> {tiles}))))"


def _flow_windows(flows: DataFrame, key: str, window_ms: int) -> DataFrame:
    def clamp(time_col: str) -> str:
        return f"greatest(least({time_col}, {TIME_BOUND_MS}), {-TIME_BOUND_MS})"

    tick_bounds = aliased_columns(
        start=f"2 * ({clamp('first_seen')} - {window_ms})",
        stop=f"2 * ({clamp('last_seen')} + {window_ms}) + 1",
    )
    valid_flows = flows.filter(
        f"{HAS_ENDPOINTS} AND first_seen IS NOT NULL AND last_seen IS NOT NULL"
    )
    return valid_flows.select(
        key, "protocol", *aliased_columns(**ENDPOINT_PAIR), *tick_bounds
    )


def summarize_alerts(
    flows: DataFrame,
    alerts: DataFrame,
    key: str,
    texts: Sequence[str] = tuple(TEXT_LISTS),
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return one summary row per flow with matching alerts; see ``attach_alerts_by_time``."""
    alert_ticks = _with_alert_ticks(alerts, texts)
    hot_pairs = _find_hot_pairs(alert_ticks)
    cells = _aggregate_alert_cells(
        hot_pairs.attach_to(alert_ticks, PAIR_KEY, "alert_no"), texts
    )
    tiles = (
        hot_pairs.attach_to(_flow_windows(flows, key, window_ms), PAIR_KEY, key)
        .withColumns(
            columns(
                start="if(base IS NULL, start, greatest(start - base, 0))",
                stop="if(base IS NULL, stop, least(stop - base, span))",
            )
        )
        .selectExpr(key, *PAIR_KEY, _window_tiles())
        .filter("first_cell < end_cell")
        .selectExpr("*", BLOCK_HASH)
    )
    earliest_texts = {TEXT_LISTS[field]: f"""array_join(
            slice(array_distinct(sort_array(flatten(collect_list({field}))).text), 1, {TEXTS_PER_FLOW}),
            {literal(TEXT_SEPARATOR)})""" for field in texts}
    return (
        join_lookup(tiles, cells, BLOCK_KEY, key, "inner")
        .filter("cell >= first_cell AND cell < end_cell")
        .groupBy(key)
        .agg(
            *aliased_columns(
                alert_count="sum(alerts)",
                max_alert_severity="max(severity)",
                **earliest_texts,
            )
        )
    )


def attach_alerts_by_time(
    flows: DataFrame,
    alerts: DataFrame,
    key: str = "row_id",
    texts: Sequence[str] = tuple(TEXT_LISTS),
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Add ``alert_count``, ``has_alert``, ``max_alert_severity`` and the first five distinct values of ``texts``.

    An alert matches a flow with the same protocol and the same two endpoints, in either direction, if it was
    raised from ``window_ms`` before the flow's first packet to ``window_ms`` after its last. Null ports count as 0.
    """
    summaries = summarize_alerts(flows, alerts, key, texts, window_ms)
    return _with_defaults(
        flows.join(summaries, key, "left"), [TEXT_LISTS[field] for field in texts]
    )


def attach_worst_alert(
    flows: DataFrame, alerts: DataFrame, key: str, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Add ``alert_count`` and the line ID, flow ID, signature and category of the most severe alert.

    Alerts are matched as in ``attach_alerts_by_time`` and ranked by ascending severity (nulls last), then ``line_id``.
    """
    fields = {
        "alert_line_id": "line_id",
        "sensor_flow_id": "flow_id",
        "signature": "signature",
        "category": "category",
    }
    # Summaries take max(severity), so replace severity with a struct that sorts highest for the most severe alert.
    sort_key = struct(
        rated="severity IS NOT NULL",
        gravity="~severity",
        earliness="~line_id",
        **fields,
    )
    summaries = summarize_alerts(
        flows, alerts.withColumns(columns(severity=sort_key)), key, (), window_ms
    )
    worst_alerts = summaries.select(
        key, "alert_count", *(f"max_alert_severity.{name}" for name in fields)
    )
    return flows.join(worst_alerts, key, "left").fillna(0, "alert_count")
