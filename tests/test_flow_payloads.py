"""Tests for concatenating payloads per flow and linking them to alerts. All traffic is synthetic."""

import hashlib
from pathlib import Path

from tests.building import (
    START_MS,
    make_alert,
    ethernet,
    ipv4,
    make_log_df,
    pcap,
    table,
    tcp,
    udp,
    write_table,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.test_metering import reference_meter_flows
from wiresift.operators.metering import Timeouts
from wiresift.plans.capture_files import decode_captures
from wiresift.plans.flow_payloads import link_flow_payloads
from wiresift.queries import captures

CLIENT_ENDPOINTS = ("10.0.0.1", 40000, "192.0.2.1", 80)
PAYLOAD_COLUMNS = ["src2dst_size", "dst2src_size", "src2dst_sha256", "dst2src_sha256"]


def summarize_payloads(*payloads: bytes) -> tuple:
    return *map(len, payloads), *(
        hashlib.sha256(payload).hexdigest() if payload else None for payload in payloads
    )


def make_capture_record(
    seconds: int, payload: bytes, reply: bool = False
) -> tuple[int, bytes]:
    packet = (
        ipv4(tcp(payload, (80, 40000)), src="192.0.2.1", dst="10.0.0.1")
        if reply
        else ipv4(tcp(payload))
    )
    return (START_MS + 1000 * seconds) * 1000, ethernet(packet)


def test_payloads_span_files_and_chunks_and_link_to_most_severe_alert(
    spark, either_join, setting, out
):
    large_payloads = [bytes([i]) * 60_000 for i in range(12)]
    records_a = [
        make_capture_record(0, b"GET "),
        make_capture_record(3, b"\xff\x00"),
        make_capture_record(3, b"\xff\x00"),
        make_capture_record(500, b"late", reply=True),
    ]
    records_b = [
        make_capture_record(1, b"/"),
        *(make_capture_record(4, payload, reply=True) for payload in large_payloads),
        (0, ethernet(ipv4(udp(), 17))),
    ]
    files = [
        {
            "fetch_id": fetch_id,
            "file_path": path,
            "origin": "attack",
            "file_bytes": pcap(records),
        }
        for fetch_id, (path, records) in enumerate(
            {"a": records_a, "b": records_b}.items()
        )
    ]
    alerts = [
        make_alert(
            0, CLIENT_ENDPOINTS, "TCP", severity=severity, signature=f"s{line_id}"
        )
        | {"flow_id": 70 + line_id}
        for line_id, severity in enumerate([None, 3, 2, 2] + [3] * 40, 1)
    ]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        flows_df = link_flow_payloads(
            spark,
            table(spark, "capture_files", files),
            None,
            make_log_df(spark, alerts),
            out,
        )
    expected = [
        (
            "a",
            1,
            *summarize_payloads(b"GET /\xff\x00\xff\x00", b"".join(large_payloads)),
            44,
            3,
            73,
            "s3",
        ),
        ("a", 4, *summarize_payloads(b"late", b""), 0, None, None, None),
        ("b", 14, *summarize_payloads(b"", b""), 0, None, None, None),
    ]
    alert_columns = ["alert_count", "alert_line_id", "sensor_flow_id", "signature"]
    assert_same_rows(
        flows_df.select("file_path", "packet_no", *PAYLOAD_COLUMNS, *alert_columns),
        expected,
    )
    chunks = (
        spark.read.parquet(f"{out}/payloads")
        .filter("direction = 'dst2src'")
        .orderBy("offset")
        .collect()
    )
    assert len(chunks) > 2 and b"".join(chunk.payload for chunk in chunks) == b"".join(
        large_payloads
    )
    assert {
        (chunk.dst_port, chunk.first_seen, chunk.signature) for chunk in chunks
    } == {(80, START_MS, "s3")}


def test_stored_capture_payloads_match_reference_concatenation(
    spark, data_dir, tmp_path
):
    files_df = spark.read.parquet(f"{data_dir}/capture_files.parquet")
    decoded_df = decode_captures(spark, files_df, str(tmp_path / "decoded")).sort(
        "file_path", "packet_no"
    )
    packets = [
        row | {"packet_id": n} for n, row in enumerate(decoded_df.toArrow().to_pylist())
    ]
    flows = reference_meter_flows(packets, Timeouts())
    flow_rows = [
        flow[0]
        | {"row_id": row_id, "first_seen": flow[0]["ms"], "last_seen": flow[-1]["ms"]}
        for row_id, flow in enumerate(flows)
    ]
    write_table(tmp_path / "run_flows.parquet", "run_flows", flow_rows)
    (tmp_path / "sensor_log.parquet").symlink_to(Path(data_dir, "sensor_log.parquet"))
    alert_counts = {
        row["row_id"]: row["alert_count"]
        for row in run_reference_sql("alerts_by_time_window", tmp_path).to_pylist()
    }

    def concat_payloads(flow: list[dict], from_source: bool) -> bytes:
        sorted_packets = sorted(flow, key=lambda row: (row["ts"], row["packet_id"]))
        return b"".join(
            row["payload"] or b""
            for row in sorted_packets
            if (row["sender"] == flow[0]["sender"]) == from_source
        )

    expected = [
        (
            flow[0]["file_path"],
            flow[0]["packet_no"],
            *summarize_payloads(
                concat_payloads(flow, True), concat_payloads(flow, False)
            ),
            alert_counts[row_id],
        )
        for row_id, flow in enumerate(flows)
    ]
    actual_df = captures.flow_payload_link(spark, data_dir)
    assert_same_rows(
        actual_df.select("file_path", "packet_no", *PAYLOAD_COLUMNS, "alert_count"),
        expected,
    )
