"""Aggregate packets into bidirectional flows.

A conversation consists of the packets that share an origin, protocol, VLAN and unordered endpoint pair. In time
order, a packet starts a new flow if it arrives more than the idle timeout after the previous packet, or more than
the active timeout after the first packet of the current flow.

Conversation sizes can be heavily skewed, so packets are never partitioned by conversation. Instead they are
pre-aggregated map-side into subflows: time slices too short to contain an idle timeout. Only the subflows are
sorted and sessionized into flows, and their count depends on a conversation's duration, not its packet rate.
An active timeout can fall inside a slice; a narrow first pass finds these split points, grouping only the few
packet timestamps that are candidates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from wiresift.functions.expressions import (
    columns,
    floor_to_multiple,
    aliased_columns,
    struct,
)
from wiresift.functions.network import (
    ENDPOINT_PAIR,
    HAS_ENDPOINTS,
    TCP,
    IS_CANONICAL_ORDER,
)
from wiresift.functions.tls import OPENS_WITH_HELLO, client_hello
from wiresift.operators.joins import join_lookup
from wiresift.storage import materialize

TCP_FLAG_BITS = {"syn": 2, "ack": 16, "fin": 1, "rst": 4, "psh": 8, "urg": 32}

# Two hashes (128 bits in total) act as a surrogate conversation key for sorts and joins.
CONVERSATION_HASH = ["mark_high", "mark_low"]
CONVERSATION_FIELDS = ["origin", "protocol", "vlan_id", *ENDPOINT_PAIR]
CONVERSATION_KEY = [*CONVERSATION_HASH, *CONVERSATION_FIELDS]
SLICE_KEY = [*CONVERSATION_HASH, "slice_start"]
SUBFLOW_KEY = [*CONVERSATION_KEY, "piece_start", "is_cut"]

# Millisecond offsets within a slice must fit in a two-byte smallint.
MAX_SLICE_MS = 30_000
INTER_ARRIVAL_TIMES = "transform(slice(offsets, 2, size(offsets)), (later, i) -> double(later - offsets[i]))"


@dataclass(frozen=True)
class Timeouts:
    """The maximum gap between packets in a flow (idle) and the maximum flow duration (active)."""

    idle_ms: int = 120_000
    active_ms: int = 1_800_000

    @property
    def slice_ms(self) -> int:
        """The slice length, short enough to contain no idle timeout and at most one active timeout."""
        return min(MAX_SLICE_MS, self.idle_ms + 1, self.active_ms + 1)


def with_conversation_key(df: DataFrame) -> DataFrame:
    """Add the ``CONVERSATION_KEY`` columns to packets or flows, dropping rows without addresses or a protocol."""
    keyed_df = df.filter(HAS_ENDPOINTS).withColumns(
        columns(vlan_id="coalesce(vlan_id, 0)", **ENDPOINT_PAIR)
    )
    hash_exprs = {
        name: f"xxhash64({salt}, {', '.join(CONVERSATION_FIELDS)})"
        for salt, name in enumerate(CONVERSATION_HASH)
    }
    return keyed_df.withColumns(columns(**hash_exprs))


def packet_order(packets: DataFrame) -> list[str]:
    """Return the columns that identify a packet and break timestamp ties."""
    return (
        ["packet_id"] if "packet_id" in packets.columns else ["file_path", "packet_no"]
    )


def _conversation_window(time_col: str) -> str:
    return f"OVER (PARTITION BY {', '.join(CONVERSATION_HASH)} ORDER BY {time_col})"


def _candidate_timeout_splits(
    packets: DataFrame, timeouts: Timeouts, open_flows: DataFrame | None
) -> DataFrame:
    """Return each slice's candidate active-timeout split ``times`` and the start of their run.

    A run is a packet sequence with no idle timeout. Its k-th split falls k active timeouts after its start plus
    some drift, because each split is delayed until the next packet. Each delay is bounded by the largest nearby
    gap, so a higher packet rate narrows the candidate range and the candidate count does not grow with packet count.
    """
    period_ms = timeouts.active_ms + 1
    slices = packets.groupBy(*SLICE_KEY).agg(
        *aliased_columns(offsets="sort_array(collect_set(smallint(ms - slice_start)))")
    )
    bound_cols = aliased_columns(
        first_ms="slice_start + offsets[0]",
        last_ms="slice_start + element_at(offsets, -1)",
    )
    slice_stats = slices.select(
        *SLICE_KEY,
        *bound_cols,
        *aliased_columns(inner_gap=f"array_max({INTER_ARRIVAL_TIMES})"),
    )
    if open_flows is not None:
        open_flow_bounds = open_flows.select(
            *CONVERSATION_HASH,
            "last_ms",
            *aliased_columns(slice_start="flow_start", first_ms="flow_start"),
        )
        slice_stats = slice_stats.unionByName(
            open_flow_bounds, allowMissingColumns=True
        )

    run_partition = f"PARTITION BY {', '.join(CONVERSATION_HASH)}, run_start"
    # Two slices that contain splits never start in the same time bucket.
    time_bucket = f"(slice_start - run_start) div {period_ms - timeouts.slice_ms + 1}"
    preceding_window = f"OVER ({run_partition}, {time_bucket} ORDER BY slice_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    phase = f"pmod(first_ms - run_start, {period_ms})"
    candidate_slices = (
        slice_stats.withColumns(
            columns(
                pause=f"first_ms - lag(last_ms) {_conversation_window('slice_start')}"
            )
        )
        .withColumns(
            columns(
                run_start=f"max(if(pause <= {timeouts.idle_ms}, NULL, first_ms)) {_conversation_window('slice_start')}"
            )
        )
        .filter(f"last_ms - run_start >= {period_ms}")
        .withColumns(columns(gap="greatest(pause, inner_gap)"))
        .withColumns(
            columns(
                wider_by=f"greatest(gap - coalesce(max(gap) {preceding_window}, 0), 0)"
            )
        )
        .withColumns(
            columns(drift=f"sum(wider_by) OVER ({run_partition} ORDER BY slice_start)")
        )
        .filter(f"{phase} <= drift OR {phase} + last_ms - first_ms >= {period_ms}")
        .select(*SLICE_KEY, "run_start", "drift")
    )
    candidate_times = f"filter(transform(offsets, step -> slice_start + step), ms -> pmod(ms - run_start, {period_ms}) <= drift)"
    return slices.join(candidate_slices.hint("merge"), SLICE_KEY).select(
        *SLICE_KEY, "run_start", *aliased_columns(times=candidate_times)
    )


def _active_timeout_splits(
    packets: DataFrame, timeouts: Timeouts, open_flows: DataFrame | None
) -> DataFrame:
    """Return the packet time ``cut_ms`` of each active-timeout split. Each split depends on the previous one."""
    active_ms = timeouts.active_ms
    restart_expr = (
        f"nullif(run_start, lag(run_start) {_conversation_window('slice_start')})"
    )
    candidates = _candidate_timeout_splits(packets, timeouts, open_flows).withColumns(
        columns(restart_from=restart_expr)
    )

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flow_start = None
        for batch in batches:
            row_indices, split_times = [], []
            for row_index, (restart_from, arrow_times) in enumerate(
                zip(batch["restart_from"].to_pylist(), batch["times"])
            ):
                flow_start = flow_start if restart_from is None else restart_from
                times = arrow_times.values.to_numpy()
                if len(times_after_timeout := times[times > flow_start + active_ms]):
                    flow_start = int(times_after_timeout[0])
                    row_indices.append(row_index)
                    split_times.append(flow_start)
            if row_indices:
                yield batch.select(SLICE_KEY).take(row_indices).append_column(
                    "cut_ms", pa.array(split_times, pa.int64())
                )

    schema = candidates.select(*SLICE_KEY).schema.toNullable().add("cut_ms", LongType())
    return candidates.sortWithinPartitions(*SLICE_KEY).mapInArrow(find_splits, schema)


def _with_subflow_key(
    packets: DataFrame, timeouts: Timeouts, open_flows: DataFrame | None = None
) -> DataFrame:
    sliced_packets = with_conversation_key(packets).withColumns(
        columns(
            ms="unix_millis(ts)",
            slice_start=floor_to_multiple("unix_millis(ts)", timeouts.slice_ms),
            upward=IS_CANONICAL_ORDER,
        )
    )
    # Filtering on the join key gives both uses of the slices the same predicate, so they reuse one shuffle.
    sliced_packets = sliced_packets.filter("slice_start IS NOT NULL")
    packets_with_splits = join_lookup(
        sliced_packets,
        _active_timeout_splits(sliced_packets, timeouts, open_flows),
        SLICE_KEY,
        ", ".join(packet_order(packets)),
    )
    return packets_with_splits.withColumns(
        columns(
            piece_start="if(ms >= cut_ms, cut_ms, slice_start)",
            is_cut="coalesce(ms >= cut_ms, false)",
        )
    )


# Metrics tracked per direction until the flow's source is known, as (aggregate function, per-packet expression).
FLAGS = f"if(protocol = {TCP}, coalesce(tcp_flags, 0), 0)"
DIRECTIONAL_AGGREGATES = {
    "packets": ("sum", "1"),
    "bytes": ("sum", "wire_length"),
    "first": ("min", "ms"),
    "last": ("max", "ms"),
    **{
        flag: ("sum", f"int({FLAGS} & {bit} != 0)")
        for flag, bit in TCP_FLAG_BITS.items()
    },
}
DIRECTION_FILTERS = {"up": "upward", "down": "NOT upward"}


def _mergeable_aggregates(order: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Return the aggregates that use the same function to roll up packets into subflows and subflows into flows."""
    return {
        "opener": ("min", f"struct(ms, {', '.join(order)}, upward)"),
        "all_flags": ("bit_or", FLAGS),
        "least_size": ("min", "wire_length"),
        "greatest_size": ("max", "wire_length"),
        "size_squares": ("sum", "double(wire_length) * wire_length"),
        **{
            f"{name}_{direction}": (agg_func, f"if({predicate}, {value}, NULL)")
            for name, (agg_func, value) in DIRECTIONAL_AGGREGATES.items()
            for direction, predicate in DIRECTION_FILTERS.items()
        },
    }


def _subflow_opening_packets(
    packets: DataFrame, order: Sequence[str], limit: int, fields: Mapping[str, str]
) -> DataFrame:
    """Collect each subflow's first ``limit`` packets. Spark applies the rank limit before and after the shuffle."""
    sort_keys = f"ms, {', '.join(order)}"
    rank = f"row_number() OVER (PARTITION BY {', '.join(SUBFLOW_KEY)} ORDER BY {sort_keys})"
    projected_packets = packets.select(
        *SUBFLOW_KEY, "ms", *order, "upward", "wire_length", *aliased_columns(**fields)
    )
    first_packets = projected_packets.withColumns(columns(rank=rank)).filter(
        f"rank <= {limit}"
    )
    packet_struct = (
        f"struct({', '.join([sort_keys, 'upward', 'wire_length', *fields])})"
    )
    return first_packets.groupBy(*SUBFLOW_KEY).agg(
        *aliased_columns(opening=f"collect_list({packet_struct})")
    )


def _subflow_tls_hellos(packets: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first well-formed TLS ClientHello in each direction of each subflow."""
    hello_struct = f"struct(ms, {', '.join(order)}, hello)"
    agg_exprs = {
        f"greeting_{direction}": f"min(if({predicate} AND hello IS NOT NULL, {hello_struct}, NULL))"
        for direction, predicate in DIRECTION_FILTERS.items()
    }
    hello_packets = packets.filter(OPENS_WITH_HELLO).withColumn(
        "hello", client_hello("payload")
    )
    return hello_packets.groupBy(*SUBFLOW_KEY).agg(*aliased_columns(**agg_exprs))


def _first_packet_aggregate(order: Sequence[str]) -> tuple[str, str]:
    """Return the aggregate that finds a subflow's first packet and an expression for its result as a struct.

    ``min`` over structs forces a sort-based aggregation, so packets with an id are packed into a single number.
    """
    if order != ["packet_id"]:
        return f"min({_mergeable_aggregates(order)['opener'][1]})", "opener"
    packed = f"(smallint(ms - piece_start) * {2**64}BD + {2**63}BD + packet_id) * 2 + int(upward)"
    unpacked = struct(
        ms=f"piece_start + opener div {2**65}BD",
        packet_id=f"(opener % {2**65}BD - opener % 2 - {2**64}BD) div 2",
        upward="opener % 2 = 1",
    )
    return f"min({packed})", unpacked


def _aggregate_subflows(packets: DataFrame, order: Sequence[str]) -> DataFrame:
    """Aggregate packets into one row per subflow.

    Inter-arrival times come from distinct millisecond offsets; packets in the same millisecond have a gap of 0.
    """
    agg_exprs = {
        name: f"{agg_func}({value})"
        for name, (agg_func, value) in _mergeable_aggregates(order).items()
    }
    agg_exprs["opener"], first_packet_expr = _first_packet_aggregate(order)
    summary_cols = aliased_columns(
        packets="count(*)", first_ms="min(ms)", last_ms="max(ms)"
    )
    return (
        packets.groupBy(*SUBFLOW_KEY)
        .agg(
            *summary_cols,
            *aliased_columns(
                offsets="sort_array(collect_set(smallint(ms - piece_start)))",
                **agg_exprs,
            ),
        )
        .withColumns(columns(steps=INTER_ARRIVAL_TIMES, opener=first_packet_expr))
        .withColumns(
            columns(
                least_gap="if(packets > size(offsets), 0D, array_min(steps))",
                greatest_gap="array_max(steps)",
                gap_squares="aggregate(steps, 0D, (total, step) -> total + step * step)",
            )
        )
        .drop("offsets", "steps")
    )


def _sample_stddev(count: str, total: str, sum_squares: str) -> str:
    return f"if({count} > 1, sqrt(greatest({sum_squares} - {total} * ({total} / {count}), 0D) / ({count} - 1)), 0D)"


def _flow_columns(order: Sequence[str]) -> dict[str, str]:
    """Return the output column expressions, treating the sender of the first packet as the flow's source."""

    def get_directional_metric(metric: str, from_source: bool = True) -> str:
        return f"if({'' if from_source else 'NOT '}opener.upward, {metric}_up, {metric}_down)"

    directions = {"src2dst": True, "dst2src": False}
    total_bytes = "(coalesce(bytes_up, 0) + coalesce(bytes_down, 0))"
    duration = "(last_ms - flow_start)"
    return {
        **{name: f"opener.{name}" for name in order},
        "origin": "origin",
        "src_ip": "if(opener.upward, low_ip, high_ip)",
        "dst_ip": "if(opener.upward, high_ip, low_ip)",
        "src_port": "if(opener.upward, low_port, high_port)",
        "dst_port": "if(opener.upward, high_port, low_port)",
        "protocol": "protocol",
        "vlan_id": "vlan_id",
        "packets": "packets",
        "bytes": total_bytes,
        **{
            f"{metric}_{direction}": f"coalesce({get_directional_metric(metric, from_source)}, 0)"
            for direction, from_source in directions.items()
            for metric in ("packets", "bytes")
        },
        **{
            f"duration_{direction}_ms": f"coalesce({get_directional_metric('last', from_source)} - {get_directional_metric('first', from_source)}, 0)"
            for direction, from_source in directions.items()
        },
        "first_seen": "flow_start",
        "last_seen": "last_ms",
        "mean_iat": f"if(packets > 1, {duration} / (packets - 1), 0D)",
        "std_iat": _sample_stddev("(packets - 1)", duration, "gap_squares"),
        "min_iat": "coalesce(least_gap, 0D)",
        "max_iat": "coalesce(greatest_gap, 0D)",
        "mean_packet_size": f"{total_bytes} / packets",
        "std_packet_size": _sample_stddev("packets", total_bytes, "size_squares"),
        "min_packet_size": "double(least_size)",
        "max_packet_size": "double(greatest_size)",
        "tcp_flags": "all_flags",
        **{
            f"{flag}_count": f"coalesce({get_directional_metric(flag)}, 0)"
            for flag in TCP_FLAG_BITS
        },
    }


def _sessionize_subflows(subflows: DataFrame, timeouts: Timeouts) -> DataFrame:
    """Add each subflow's ``flow_start`` and the ``gap`` since the previous subflow in the same flow."""
    return (
        subflows.withColumns(
            columns(
                pause=f"first_ms - lag(last_ms) {_conversation_window('piece_start')}"
            )
        )
        .withColumns(
            columns(
                gap=f"if(pause <= {timeouts.idle_ms} AND NOT is_cut, double(pause), NULL)"
            )
        )
        .withColumns(
            columns(
                flow_start=f"max(if(gap IS NULL, first_ms, NULL)) {_conversation_window('piece_start')}"
            )
        )
    )


def _merge_subflows(
    subflows: DataFrame, order: Sequence[str], **more: str
) -> DataFrame:
    agg_exprs = {
        name: f"{agg_func}({name})"
        for name, (agg_func, _) in _mergeable_aggregates(order).items()
    } | {
        "packets": "sum(packets)",
        "last_ms": "max(last_ms)",
        "least_gap": "min(least(least_gap, gap))",
        "greatest_gap": "max(greatest(greatest_gap, gap))",
        "gap_squares": "sum(gap_squares + coalesce(gap * gap, 0))",
    }
    return subflows.groupBy(*CONVERSATION_KEY, "flow_start").agg(
        *aliased_columns(**agg_exprs, **more)
    )


def aggregate_flows(
    packets: DataFrame,
    timeouts: Timeouts = Timeouts(),
    open_flows: DataFrame | None = None,
) -> DataFrame:
    """Compute intermediate per-flow aggregates, extending any earlier ones in ``open_flows`` with later packets."""
    order = packet_order(packets)
    subflows = _aggregate_subflows(
        _with_subflow_key(packets, timeouts, open_flows), order
    )
    if open_flows is not None:
        open_subflows = open_flows.withColumns(
            columns(piece_start="flow_start", first_ms="flow_start", is_cut="false")
        )
        subflows = subflows.unionByName(open_subflows.drop("flow_start"))
    return _merge_subflows(_sessionize_subflows(subflows, timeouts), order)


def finalize_flows(flow_aggregates: DataFrame, **more: str) -> DataFrame:
    """Convert the output of ``aggregate_flows`` to the ``meter_flows`` schema."""
    order = packet_order(flow_aggregates.select("opener.*"))
    return flow_aggregates.select(
        *aliased_columns(**_flow_columns(order), **more)
    ).withColumnRenamed("packet_id", "flow_id")


def meter_flows(
    packets: DataFrame,
    timeouts: Timeouts = Timeouts(),
    opening_packets: int = 0,
    opening_fields: Mapping[str, str] | None = None,
    greetings: bool = False,
) -> DataFrame:
    """Return one row per flow, keyed by its first packet, with endpoints and volume, timing, size and flag statistics.

    ``opening_packets=N`` adds ``opening``, an array of the first N packets with their ``ms``, ``upward``,
    ``wire_length`` and ``opening_fields``. ``greetings`` adds the server name and fingerprint from the source's
    first TLS ClientHello. Metrics that the caller does not select are pruned from the query plan.
    """
    order = packet_order(packets)
    keyed_packets = _with_subflow_key(packets, timeouts)
    subflows = _aggregate_subflows(keyed_packets, order)
    extra_aggs = {}
    extra_cols = {}
    if opening_packets:
        subflows = subflows.join(
            _subflow_opening_packets(
                keyed_packets, order, opening_packets, opening_fields or {}
            ).hint("merge"),
            SUBFLOW_KEY,
        )
        extra_aggs["opening"] = (
            f"slice(sort_array(flatten(collect_list(opening))), 1, {opening_packets})"
        )
        extra_cols["opening"] = "opening"
    if greetings:
        subflows = subflows.join(
            _subflow_tls_hellos(keyed_packets, order).hint("merge"), SUBFLOW_KEY, "left"
        )
        extra_aggs |= {
            f"greeting_{direction}": f"min(greeting_{direction})"
            for direction in DIRECTION_FILTERS
        }
        for index, name in enumerate(["requested_server_name", "client_fingerprint"]):
            extra_cols[name] = (
                f"coalesce(if(opener.upward, greeting_up, greeting_down).hello[{index}], '')"
            )
    return finalize_flows(
        _merge_subflows(_sessionize_subflows(subflows, timeouts), order, **extra_aggs),
        **extra_cols,
    )


def meter_with_packets(
    packets: DataFrame, wanted: str, timeouts: Timeouts = Timeouts()
) -> tuple[DataFrame, DataFrame]:
    """Return the flows, and the packets matching ``wanted`` with their ``flow`` key and a ``from_source`` flag."""
    order = packet_order(packets)
    keyed_packets = _with_subflow_key(packets, timeouts)
    subflows = materialize(
        _sessionize_subflows(_aggregate_subflows(keyed_packets, order), timeouts)
    )
    first_packet_expr = (
        f"min(opener) OVER (PARTITION BY {', '.join(CONVERSATION_HASH)}, flow_start)"
    )
    first_packets = subflows.select(
        *SUBFLOW_KEY, *aliased_columns(opener=first_packet_expr)
    )
    flow_key = f"struct({', '.join(f'opener.{name}' for name in order)})"
    flow_packets = join_lookup(
        keyed_packets.filter(wanted),
        first_packets,
        SUBFLOW_KEY,
        ", ".join(order),
        "inner",
    )
    flow_packets = flow_packets.select(
        *packets.columns,
        *aliased_columns(flow=flow_key, from_source="upward = opener.upward"),
    )
    return finalize_flows(_merge_subflows(subflows, order)), flow_packets
