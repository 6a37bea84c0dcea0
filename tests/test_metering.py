"""Tests for metering packets into flows. All traffic is synthetic."""

import hashlib
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.building import (
    EPOCH,
    START_MS,
    client_hello,
    make_packet,
    random_packets,
    table,
)
from tests.comparing import assert_same_rows
from tests.events import recorded
from wiresift.functions.expressions import literal, aliased_columns
from wiresift.operators.metering import Timeouts, meter_flows


def reference_meter_flows(rows: list[dict], timeouts: Timeouts) -> list[list[dict]]:
    conversations = defaultdict(list)
    for row in sorted(
        (row for row in rows if row["src_ip"]),
        key=lambda row: (row["ts"], row["packet_id"]),
    ):
        endpoints = [
            (row[f"{side}_ip"], row[f"{side}_port"] or 0) for side in ("src", "dst")
        ]
        packet = row | {
            "ms": (row["ts"] - EPOCH) // timedelta(milliseconds=1),
            "sender": endpoints[0],
        }
        conversations[
            row["origin"],
            row["protocol"],
            row.get("vlan_id") or 0,
            frozenset(endpoints),
        ].append(packet)
    flows = []
    for conversation in conversations.values():
        flow = []
        for row in sorted(conversation, key=lambda row: (row["ms"], row["packet_id"])):
            deadline = flow and min(
                flow[-1]["ms"] + timeouts.idle_ms, flow[0]["ms"] + timeouts.active_ms
            )
            if not flow or row["ms"] > deadline:
                flows.append(flow := [])
            flow.append(row)
    return flows


def _summarize_flow(flow: list[dict]) -> tuple:
    src2dst_packets = [row for row in flow if row["sender"] == flow[0]["sender"]]
    inter_arrival_ms = [
        float(later["ms"] - earlier["ms"]) for earlier, later in pairwise(flow)
    ]
    return (
        flow[0]["packet_id"],
        *flow[0]["sender"],
        len(flow),
        sum(row["wire_length"] for row in src2dst_packets),
        src2dst_packets[-1]["ms"] - src2dst_packets[0]["ms"],
        sum(
            row["protocol"] == 6 and row["tcp_flags"] in (2, 18)
            for row in src2dst_packets
        ),
        min(inter_arrival_ms, default=0.0),
        max(inter_arrival_ms, default=0.0),
        statistics.stdev(inter_arrival_ms) if len(inter_arrival_ms) > 1 else 0.0,
        [row["packet_id"] for row in flow[:4]],
    )


@pytest.mark.parametrize(
    "timeouts, pauses",
    [
        (Timeouts(), [0, 0.3, 1000, 9000, 9000, 20_000] * 20 + [120_000, 120_001]),
        (Timeouts(idle_ms=20, active_ms=100), [0, 0.4, 1, 2, 5] * 10 + [20, 21]),
        (Timeouts(idle_ms=50, active_ms=7), [0, 1, 1, 3, 7, 8, 60]),
    ],
)
def test_flows_match_reference_metering(spark, either_join, setting, timeouts, pauses):
    rows = random_packets(3000, pauses)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        flows_df = meter_flows(
            table(spark, "packets", rows), timeouts, opening_packets=4
        )
    columns = "flow_id src_ip src_port packets bytes_src2dst duration_src2dst_ms syn_count min_iat max_iat std_iat"
    assert_same_rows(
        flows_df.select(*columns.split(), "opening.packet_id"),
        map(_summarize_flow, reference_meter_flows(rows, timeouts)),
    )


def test_sequential_scan_shuffle_read_does_not_scale_with_packet_count(spark, tmp_path):
    def measure_max_shuffle_bytes(packet_count: int) -> int:
        header = {
            name: value
            for name, value in make_packet(0, 0, vlan_id=0, tcp_flags=0).items()
            if name != "ts"
        }
        ts_within_six_hours = (
            f"timestamp_millis({START_MS} + pmod(xxhash64(id), 21600000))"
        )
        fields = {name: literal(value) for name, value in header.items()} | {
            "packet_id": "id",
            "ts": ts_within_six_hours,
        }
        with recorded(spark, tmp_path) as event_log:
            assert (
                meter_flows(
                    spark.range(packet_count).select(*aliased_columns(**fields))
                ).count()
                == 12
            )
        scan_tasks = (
            task
            for stage, task in event_log.tasks()
            if "MapInArrow" in str(stage["Stage Info"]["RDD Info"])
        )
        return max(
            task["Shuffle Read Metrics"]["Local Bytes Read"] for task in scan_tasks
        )

    assert (
        0
        < measure_max_shuffle_bytes(1_000_000)
        < 1.5 * measure_max_shuffle_bytes(100_000)
        < 15_000
    )


def test_packet_ids_break_timestamp_ties_across_int64_range(spark):
    id_groups = [[2**63 - 1, -(2**63)], [-1, -2], [2**63 - 1], [0, -1]]
    rows = [
        make_packet(packet_id, 200_000 * i + 29_999, reply=packet_id % 2 == 0)
        for i, tied_ids in enumerate(id_groups)
        for packet_id in tied_ids
    ]
    expected = [
        (min(tied_ids), 443 if min(tied_ids) % 2 == 0 else 40000)
        for tied_ids in id_groups
    ]
    assert_same_rows(
        meter_flows(table(spark, "packets", rows)).select("flow_id", "src_port"),
        expected,
    )


def test_flow_splits_only_when_timeout_is_exceeded(spark):
    offsets_ms = [*range(0, 1_800_001, 120_000), 1_800_000.9, 1_800_001, 1_920_002]
    flows_df = meter_flows(
        table(
            spark,
            "packets",
            [make_packet(packet_id, ms) for packet_id, ms in enumerate(offsets_ms)],
        )
    )
    assert_same_rows(
        flows_df.selectExpr(f"first_seen - {START_MS}", "packets"),
        [(0, 17), (1_800_001, 1), (1_920_002, 1)],
    )


def test_tls_metadata_uses_first_complete_client_hello_from_source(spark):
    hello = client_hello("Mail.example.test")
    invalid_payloads = [
        None,
        b"",
        hello[:-1],
        hello[:46] + b"\xff" + hello[47:],
        b"\x17" + hello[1:],
    ]
    rows = [
        make_packet(i, i, payload=payload) for i, payload in enumerate(invalid_payloads)
    ]
    rows += [
        make_packet(5, 5, reply=True, payload=client_hello("reply.test")),
        make_packet(6, 60_000, payload=hello + b"more"),
    ]
    rows += [
        make_packet(7, 60_000, payload=client_hello("later.test")),
        make_packet(8, 0, protocol=17, payload=hello),
    ]
    rows += [make_packet(9, 0, dst_port=9, payload=client_hello(None))]
    ja3_with_sni, ja3_without_sni = (
        hashlib.md5(f"771,4865-49195,{extensions},29-23,0".encode()).hexdigest()
        for extensions in ("0-10-11", "10-11")
    )
    flows_df = meter_flows(table(spark, "packets", rows), greetings=True)
    expected = [
        (0, "Mail.example.test", ja3_with_sni),
        (8, "", ""),
        (9, "", ja3_without_sni),
    ]
    assert_same_rows(
        flows_df.select("flow_id", "requested_server_name", "client_fingerprint"),
        expected,
    )
