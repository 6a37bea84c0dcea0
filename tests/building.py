"""Test data builders. All traffic, log lines and addresses are synthetic."""

import ipaddress
import json
import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiresift.schemas import TABLES, to_ddl

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START_MS = 1_740_960_000_000
ENDPOINTS = (
    [("a", 1, "b", 2)] * 4
    + [("b", 2, "a", 1)] * 3
    + [("a", 2, "b", 1), ("c", None, "c", 0), (None, 1, "b", 2)]
)


def instant(microseconds: int) -> datetime:
    return EPOCH + timedelta(microseconds=microseconds)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame from dicts using the named table's schema. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(directory: Path, contents: dict[str, bytes | str]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_csv_output(directory: str | Path) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(part_file) for part_file in sorted(Path(directory).glob("*.csv"))],
        ignore_index=True,
    )


def read_json_output(path: str | Path):
    return json.loads(Path(path).read_text())


def make_log_rows(lines: list[str | dict], first_id: int = 1) -> list[dict]:
    texts = [
        line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
        for line in lines
    ]
    return [
        {"line_id": line_id, "log_file": "events.json", "line_text": text}
        for line_id, text in enumerate(texts, first_id)
    ]


def make_log_df(spark, lines: list[str | dict], first_id: int = 1):
    return table(spark, "sensor_log", make_log_rows(lines, first_id))


def body_event(body: str) -> dict:
    return {"event_type": "http", "http": {"request_body": body}}


def make_packet(packet_id: int, ms: float, reply: bool = False, **fields) -> dict:
    endpoints = [("10.0.0.1", 40000), ("192.0.2.1", 443)]
    (src_ip, src_port), (dst_ip, dst_port) = reversed(endpoints) if reply else endpoints
    header = {
        "src_ip": src_ip,
        "dst_ip": dst_ip,
        "src_port": src_port,
        "dst_port": dst_port,
        "protocol": 6,
    }
    timestamp = instant(START_MS * 1000 + round(ms * 1000))
    return (
        {"packet_id": packet_id, "origin": "attack", "ts": timestamp, "wire_length": 60}
        | header
        | fields
    )


def tcp(
    payload: bytes = b"", ports=(40000, 80), flags: int = 2, options: bytes = b""
) -> bytes:
    return (
        struct.pack(">HH8xBB6x", *ports, (5 + len(options) // 4) << 4, flags)
        + options
        + payload
    )


def udp(payload: bytes = b"", ports=(5353, 53)) -> bytes:
    return struct.pack(">HHH2x", *ports, 8 + len(payload)) + payload


def ipv4(
    body: bytes, protocol=6, src="10.0.0.1", dst="192.0.2.1", options=b"", fragment=0
) -> bytes:
    header_length = 20 + len(options)
    header = struct.pack(
        ">BxH2xHxB2x",
        0x40 | header_length // 4,
        header_length + len(body),
        fragment,
        protocol,
    )
    return (
        b"\x08\x00"
        + header
        + ipaddress.ip_address(src).packed
        + ipaddress.ip_address(dst).packed
        + options
        + body
    )


def ipv6(body: bytes, next_header=6, src="2001:db8::1", dst="2001:db8::2") -> bytes:
    header = struct.pack(">B3xHBx", 0x60, len(body), next_header)
    return (
        b"\x86\xdd"
        + header
        + ipaddress.ip_address(src).packed
        + ipaddress.ip_address(dst).packed
        + body
    )


def ethernet(ethertype_and_payload: bytes, vlan: int | None = None) -> bytes:
    return (
        bytes(12)
        + (b"" if vlan is None else struct.pack(">HH", 0x8100, vlan))
        + ethertype_and_payload
    )


def pcap(records: list[tuple[int, bytes]], byte_order: str = "<") -> bytes:
    content = struct.pack(byte_order + "IHH8xII", 0xA1B2C3D4, 2, 4, 65535, 1)
    for microseconds, frame in records:
        content += (
            struct.pack(
                byte_order + "IIII",
                *divmod(microseconds, 10**6),
                len(frame),
                len(frame) + 4,
            )
            + frame
        )
    return content


def pcapng(
    records: list[tuple[int, bytes]], byte_order: str = "<", nanoseconds: bool = False
) -> bytes:
    def pack_block(block_type: int, body: bytes) -> bytes:
        body += bytes(-len(body) % 4)
        return (
            struct.pack(byte_order + "II", block_type, len(body) + 12)
            + body
            + struct.pack(byte_order + "I", len(body) + 12)
        )

    resolution_option = (
        struct.pack(byte_order + "HHB3x4x", 9, 1, 9) if nanoseconds else b""
    )
    content = pack_block(
        0x0A0D0D0A, struct.pack(byte_order + "IHHq", 0x1A2B3C4D, 1, 0, -1)
    )
    content += pack_block(
        1, struct.pack(byte_order + "H2xI", 1, 65535) + resolution_option
    )
    for microseconds, frame in records:
        timestamp_parts = divmod(microseconds * (1000 if nanoseconds else 1), 2**32)
        content += pack_block(
            6,
            struct.pack(
                byte_order + "5I", 0, *timestamp_parts, len(frame), len(frame) + 4
            )
            + frame,
        )
    return content + pack_block(5, bytes(12))


def lz4(content: bytes) -> bytes:
    return pa.compress(content, "lz4", asbytes=True)


def _length_prefixed(content: bytes, length_bytes: int) -> bytes:
    return len(content).to_bytes(length_bytes) + content


def client_hello(host: str | None) -> bytes:
    """A greeting whose JA3 text is '771,4865-49195,0-10-11,29-23,0', without the '0-' if there is no host."""
    extensions = {0x2A2A: b""} | (
        {0: _length_prefixed(b"\0" + _length_prefixed(host.encode(), 2), 2)}
        if host
        else {}
    )
    extensions |= {
        10: _length_prefixed(struct.pack(">3H", 0x3A3A, 29, 23), 2),
        11: _length_prefixed(b"\0", 1),
    }
    hello = (
        b"\x03\x03"
        + bytes(32)
        + _length_prefixed(b"id", 1)
        + _length_prefixed(struct.pack(">3H", 0x0A0A, 4865, 49195), 2)
        + b"\x01\0"
    )
    hello += _length_prefixed(
        b"".join(
            ext_type.to_bytes(2) + _length_prefixed(body, 2)
            for ext_type, body in extensions.items()
        ),
        2,
    )
    return b"\x16\x03\x01" + _length_prefixed(b"\x01" + _length_prefixed(hello, 3), 2)


def random_packets(count: int, gaps_ms: list[float], seed: int = 1) -> list[dict]:
    """Generate packets for a few flows, with one hot key, tied timestamps, identical endpoints and null header fields."""
    rng, rows, ms = random.Random(seed), [], 0.0
    variants = [{}] * 12 + [
        {"vlan_id": 0},
        {"vlan_id": 5},
        {"origin": "benign"},
        {"protocol": 17},
        {"src_ip": None},
    ]
    variants += [
        {"src_port": None, "dst_port": None},
        {"src_ip": "a", "dst_ip": "a", "src_port": 1, "dst_port": 1},
    ]
    for packet_id in rng.sample(range(10 * count), count):
        ms += rng.choice(gaps_ms)
        extra_fields = {
            "wire_length": rng.choice([60, 60, 1500]),
            "tcp_flags": rng.choice([None, 2, 16, 18]),
        }
        rows.append(
            make_packet(
                packet_id,
                ms,
                rng.random() < 0.4,
                **extra_fields,
                **rng.choice(variants),
            )
        )
    return rows


def make_near_duplicates(seed: int = 5) -> list[str]:
    """Generate clusters of near-duplicate texts, including exact duplicates, very short texts and non-BMP characters."""
    rng = random.Random(seed)
    alphabet = "abcdefgh &=\n🐚命"
    texts = [
        "a",
        "abcd",
        "abcde",
        "abcdef",
        " ",
        "aaaaa",
        "a" * 40,
        "a" * 41,
        "🐚" * 4,
        "abcde",
    ]
    for length in [8, 12, 20, 30, 60, 200, 380, 390, 3000] * 2:
        chars = rng.choices(alphabet, k=length)
        for _ in range(6):
            texts.append("".join(chars))
            for _ in range(rng.randrange(1 + length // 25 + 1)):
                index = rng.randrange(len(chars))
                chars[index : index + 1] = rng.choices(alphabet, k=rng.randrange(3))
    rng.shuffle(texts)
    return texts


def make_alert(
    microseconds: int, endpoints=ENDPOINTS[0], proto: str = "UDP", **alert_fields
) -> dict:
    endpoint_fields = dict(
        zip(("src_ip", "src_port", "dest_ip", "dest_port"), endpoints)
    )
    timestamp = instant(START_MS * 1000 + microseconds).isoformat()
    return {
        "event_type": "alert",
        "timestamp": timestamp,
        "proto": proto,
        "alert": alert_fields,
    } | endpoint_fields


def make_flow(
    row_id: int,
    first_seen: int | None,
    last_seen: int | None,
    endpoints=ENDPOINTS[0],
    protocol: int = 17,
) -> dict:
    endpoint_fields = dict(zip(("src_ip", "src_port", "dst_ip", "dst_port"), endpoints))
    return {
        "row_id": row_id,
        "first_seen": first_seen,
        "last_seen": last_seen,
        "protocol": protocol,
    } | endpoint_fields


def random_traffic(seed: int = 3) -> tuple[list[dict], list[dict]]:
    """Generate flows of varying duration and alerts on and off millisecond boundaries, skewed by endpoint pair."""
    rng = random.Random(seed)
    texts = [None, "", "a", "A", "a ", "b | c", "é", "🐚", "￿", *"defgh"]
    alerts = [
        make_alert(
            rng.randrange(3000) * 250_000 + rng.choice([0, 0, 1, -1]),
            rng.choice(ENDPOINTS),
            rng.choice(["UDP"] * 30 + ["TCP", "udp", "GRE"]),
            signature=rng.choice(texts),
            category=rng.choice(texts[:5]),
            severity=rng.choice([None, rng.randrange(1000)]),
        )
        for _ in range(2500)
    ]
    flows = [
        make_flow(-1, -(2**63), 2**63 - 1),
        make_flow(-2, None, START_MS),
        make_flow(-3, 0, 0),
        make_flow(-4, START_MS, None),
    ]
    for row_id in range(600):
        first_seen = START_MS + rng.randrange(-100, 3100) * 250
        duration_ms = rng.choice([0, 1, 250, 30_000, 900_000, -9750, -10_000, -10_001])
        flows.append(
            make_flow(
                row_id,
                first_seen,
                first_seen + duration_ms,
                rng.choice(ENDPOINTS),
                rng.choice([17, 17, 17, 6, 47, None]),
            )
        )
    return flows, alerts + alerts[:200]
