"""Streaming correlation of flows and alerts.

A stream-stream join would emit every matching pair, skew a hot endpoint pair into one task and drop data that
arrives after its watermark. Both sides are written to tables instead, and each batch recomputes the summaries of
the affected flows. Compaction sorts both tables by hour and endpoint pair, so Parquet statistics can skip data
that a batch cannot match.
"""

from functools import partial
from itertools import accumulate, batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiresift.functions.expressions import columns, floor_to_multiple, aliased_columns
from wiresift.functions.network import ENDPOINT_PAIR, protocol_number
from wiresift.operators.correlation import (
    TIME_BOUND_MS,
    PAIR_KEY,
    WINDOW_MS,
    attach_alerts_by_time,
)
from wiresift.operators.joins import join_lookup
from wiresift.schemas import to_ddl
from wiresift.session import run_concurrently
from wiresift.sources import sensor_log
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.files import Source
from wiresift.sources.tables import BATCH_BYTES, read_stream
from wiresift.storage import materialize
from wiresift.streaming.runner import start_batches

SUMMARY_SCHEMA = {
    "row_id": "bigint",
    "alert_count": "bigint",
    "has_alert": "boolean",
    "max_alert_severity": "int",
    "alert_signatures": "string",
}

PAIR_HASH = f"xxhash64({', '.join(PAIR_KEY)})"
HOUR_MS = 3_600_000
# A longer duration indicates a corrupt timestamp. Such flows are looked up by endpoint pair instead.
MAX_PLAUSIBLE_DURATION_MS = 24 * HOUR_MS
GRID_MS = 60_000
# Above this many distinct time ranges or endpoint pairs, a batch justifies a full scan of the other side.
MAX_IN_LIST_SIZE = 10_000
MAX_RANGES = 32


def _summaries_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/summaries", to_ddl(SUMMARY_SCHEMA))


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge the input into at most ``MAX_RANGES`` covering ranges, split at the widest gaps."""
    if not ranges:
        return []
    starts, stops = zip(*sorted(ranges))
    running_max_stops = list(accumulate(stops, max))
    gaps = [
        (stop, start)
        for stop, start in zip(running_max_stops, starts[1:])
        if stop < start
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    return list(
        batched(
            [starts[0], *chain.from_iterable(widest_gaps), running_max_stops[-1]], 2
        )
    )


def _build_pushdown_filter(windows: DataFrame, start_col: str, end_col: str) -> str:
    """Build a pushdown predicate that keeps every row whose ``start_col`` to ``end_col`` range could match a window.

    ``windows`` must have the columns ``pair_hash``, ``earliest`` and ``latest``.
    """
    is_plausible = f"latest - earliest <= {MAX_PLAUSIBLE_DURATION_MS}"
    aligned_range = f"array({floor_to_multiple('earliest', GRID_MS)}, {floor_to_multiple('latest', GRID_MS)} + {GRID_MS})"
    filter_cols = aliased_columns(
        times=f"if({is_plausible}, {aligned_range}, NULL)",
        pair=f"if({is_plausible}, NULL, pair_hash)",
    )
    filter_rows = (
        windows.filter("earliest <= latest")
        .select(*filter_cols)
        .distinct()
        .take(MAX_IN_LIST_SIZE + 1)
    )
    if len(filter_rows) > MAX_IN_LIST_SIZE:
        return "true"
    ranges = _merge_ranges([row.times for row in filter_rows if row.times])
    conditions = [
        f"{end_col} >= {start} AND {start_col} <= {stop}" for start, stop in ranges
    ]
    if pair_hashes := [f"{row.pair}L" for row in filter_rows if not row.times]:
        conditions.append(f"pair_hash IN ({', '.join(pair_hashes)})")
    return " OR ".join(conditions) or "false"


def _find_affected_flows(
    flows: DataFrame, alerts: DataFrame, window_ms: int
) -> DataFrame:
    """Return flows whose window overlaps the time range of the alerts on the same endpoint pair."""
    alert_windows = alerts.select(
        "pair_hash",
        *aliased_columns(
            earliest=f"alert_ms - {window_ms}", latest=f"alert_ms + {window_ms}"
        ),
    )
    pair_ranges = alert_windows.groupBy("pair_hash").agg(
        *aliased_columns(earliest="min(earliest)", latest="max(latest)")
    )
    candidates = join_lookup(
        flows.filter(_build_pushdown_filter(alert_windows, "first_seen", "last_seen")),
        pair_ranges,
        ["pair_hash"],
        "row_id",
        "inner",
    )
    return candidates.filter("last_seen >= earliest AND first_seen <= latest").select(
        *flows.columns
    )


def _with_clustering_columns(
    df: DataFrame, protocol_expr: str, time_col: str
) -> DataFrame:
    """Add the ``hour`` and ``pair_hash`` columns used to cluster the flow and alert tables."""
    with_pair_key = df.withColumns(columns(protocol=protocol_expr, **ENDPOINT_PAIR))
    return with_pair_key.select(
        *df.columns,
        *aliased_columns(hour=f"{time_col} div {HOUR_MS}", pair_hash=PAIR_HASH),
    )


def _correlate_batch(
    output_dir: str, window_ms: int, batch: DataFrame, batch_no: int
) -> None:
    spark = batch.sparkSession
    new_flows = _with_clustering_columns(
        batch.filter("flow IS NOT NULL").select("flow.*"), "protocol", "first_seen"
    )
    lines = sensor_log.with_line_ids(
        batch.filter("line IS NOT NULL").select("line.*"), batch_no
    )
    new_alerts = sensor_log.alert_events(lines).withColumns(
        columns(alert_ms="unix_millis(alert_ts)")
    )
    new_alerts = _with_clustering_columns(
        new_alerts, protocol_number("proto"), "alert_ms"
    )
    flow_table = BatchTable(spark, f"{output_dir}/flows", new_flows.schema)
    alert_table = BatchTable(spark, f"{output_dir}/alerts", new_alerts.schema)
    run_concurrently(
        spark,
        partial(flow_table.write, new_flows, batch_no),
        partial(alert_table.write, new_alerts, batch_no),
    )
    flows = flow_table.read_batch(batch_no)
    alerts = alert_table.read(before=batch_no + 1)
    if batch_no:
        affected_flows = _find_affected_flows(
            flow_table.read(before=batch_no),
            alert_table.read_batch(batch_no),
            window_ms,
        )
        flows = materialize(flows.unionByName(affected_flows))
        clamped_start, clamped_end = (
            f"greatest(least({time_col}, {TIME_BOUND_MS}), {-TIME_BOUND_MS})"
            for time_col in ("first_seen", "last_seen")
        )
        window_bounds = aliased_columns(
            earliest=f"{clamped_start} - {window_ms}",
            latest=f"{clamped_end} + {window_ms}",
        )
        flow_windows = flows.dropna(subset=["first_seen", "last_seen"]).select(
            "pair_hash", *window_bounds
        )
        alerts = alerts.filter(
            _build_pushdown_filter(flow_windows, "alert_ms", "alert_ms")
        )
    summaries = attach_alerts_by_time(
        flows, alerts, texts=["signature"], window_ms=window_ms
    )
    summary_table = _summaries_table(spark, output_dir)
    summary_table.write(summaries.select(*SUMMARY_SCHEMA), batch_no)
    summary_table.compact(batch_no, key="row_id")
    for table in (flow_table, alert_table):
        table.compact(batch_no, order=["hour", "pair_hash"])


def stream_alert_summaries(
    spark: SparkSession,
    flows: Source,
    log: Source,
    output_dir: str,
    window_ms: int = WINDOW_MS,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain each flow's alert summary in the ``summaries`` table, regardless of flow and alert arrival order."""
    flow_stream = read_stream(spark, flows, "run_flows", batch_bytes).selectExpr(
        "struct(*) AS flow"
    )
    log_stream = sensor_log.read_log_stream(spark, log, batch_bytes).selectExpr(
        "struct(*) AS line"
    )
    combined_stream = flow_stream.unionByName(log_stream, allowMissingColumns=True)
    return start_batches(
        combined_stream,
        partial(_correlate_batch, output_dir, window_ms),
        output_dir,
        interval,
    )


def current_alert_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest alert summary for each flow processed so far."""
    return _summaries_table(spark, output_dir).latest("row_id")
