"""Tests for packet capture files. All captures, including the corrupt ones, are synthetic."""

import hashlib
import ipaddress

import pytest

from tests.building import (
    ethernet,
    instant,
    ipv4,
    lz4,
    pcap,
    pcapng,
    table,
    tcp,
    write_files,
    write_table,
    read_csv_output,
    read_json_output,
)
from tests.comparing import assert_same_rows, collect_rows
from wiresift.errors import InputError
from wiresift.plans.capture_files import (
    check_captures,
    read_stored_captures,
    merge_captures,
    upsert_captures,
)
from wiresift.queries import captures

RECORDS = [
    (1_740_960_000_000_001 + 7 * i, ethernet(ipv4(tcp(bytes(i))))) for i in range(5)
]
GOOD, CUT = pcap(RECORDS), pcap(RECORDS)[:-1]


def _make_capture_files_df(spark, fetches: list[tuple[int, str, bytes]]):
    rows = [
        {"fetch_id": fetch_id, "file_path": path, "origin": path[0], "file_bytes": data}
        for fetch_id, path, data in fetches
    ]
    return table(spark, "capture_files", rows)


def test_audit_reports_first_matching_status(spark, tmp_path, out):
    cases = {
        "a.pcap": (GOOD, "ok", "d4c3b2a1", 5),
        "b b.pcap.lz4": (lz4(pcap(RECORDS, ">")), "ok", "a1b2c3d4", 5),
        "c.pcapng": (pcapng([], ">"), "ok", "0a0d0d0a", 0),
        "d.pcap.lz4": (b"", "empty", None, None),
        "e.pcap.lz4": (lz4(GOOD)[:-2], "bad_compression", None, None),
        "f.pcap.lz4": (lz4(b"<html>" * 99_999)[:-2], "bad_compression", None, None),
        "g.pcap.lz4": (GOOD, "bad_compression", None, None),
        "h.pcap.lz4": (lz4(b""), "unknown_format", None, None),
        "i.pcap": (lz4(GOOD), "unknown_format", "04224d18", None),
        "j.pcap": (CUT, "truncated", "d4c3b2a1", None),
        "k.pcap": (GOOD[:20], "truncated", "d4c3b2a1", None),
        "l.pcap": (GOOD + b"\xff" * 16, "truncated", "d4c3b2a1", None),
        "m.pcapng": (pcapng(RECORDS) + bytes(12), "truncated", "0a0d0d0a", None),
        "n.pcapng": (pcapng(RECORDS)[:4], "truncated", "0a0d0d0a", None),
        "o.pcap": (pcap([(1, bytes(200_000))]), "ok", "d4c3b2a1", 1),
    }
    input_dir = write_files(
        tmp_path / "in",
        {name: case[0] for name, case in cases.items()} | {"notes.txt": "no capture"},
    )
    audit_rows = check_captures(spark, input_dir, out).orderBy("fetch_id").collect()
    assert [row[2:] for row in audit_rows] == [
        (len(content), *expected) for content, *expected in cases.values()
    ]
    assert (
        read_json_output(f"{out}/files.json")["damaged_files"]
        == len(read_csv_output(f"{out}/damaged_files"))
        == 11
    )


def test_captures_are_detected_by_extension_or_magic_bytes(spark, tmp_path, out):
    valid_files = {
        "a.pcap": GOOD,
        "B.PCAP": GOOD,
        "_c.pcap": GOOD,
        "trace.1741.lz4": lz4(GOOD),
        ".ring/x/dump": GOOD,
    }
    other_files = {
        "cut.lz4": lz4(GOOD)[:-2],
        "notes.txt": "no capture",
        ".a.pcap.crc": "crc",
        "_SUCCESS": "",
    }
    input_dir = write_files(tmp_path / "in", valid_files | other_files)
    audit_rows = (
        check_captures(spark, input_dir, out).select("file_path", "status").collect()
    )
    status_by_path = {
        path.removeprefix(f"file://{input_dir}/"): status for path, status in audit_rows
    }
    assert status_by_path == dict.fromkeys(valid_files, "ok") | {
        "cut.lz4": "bad_compression"
    }
    assert check_captures(spark, f"{input_dir}/*.lz4", out).count() == 2


def test_packets_are_identical_across_capture_formats(spark, out):
    encodings = [
        GOOD,
        pcap(RECORDS, ">"),
        pcapng(RECORDS),
        pcapng(RECORDS, ">", nanoseconds=True),
    ]
    fetches = [
        (fetch_id, f"a{fetch_id}", content)
        for fetch_id, content in enumerate(encodings)
    ]
    fetches += [
        (4, "b.lz4", lz4(CUT)),
        (5, "b.lz4", lz4(pcap(RECORDS[::-1]))),
        (6, "b.lz4", lz4(GOOD)),
    ]
    merged_df = merge_captures(spark, _make_capture_files_df(spark, fetches), out)
    packets = [
        (instant(timestamp_us), len(frame) + 4, frame)
        for timestamp_us, frame in RECORDS
    ]
    expected = [
        (f"a{file_idx}", n + 1, 4 * n + file_idx + 1, *packets[n])
        for n in range(5)
        for file_idx in range(4)
    ]
    expected += [("b.lz4", 5 - n, n + 1, *packets[n]) for n in range(5)]
    columns = ["file_path", "packet_no", "merged_no", "ts", "wire_length", "frame"]
    assert_same_rows(merged_df.select(*columns), expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/merged_packets").select(*columns), expected
    )
    with pytest.raises(InputError, match="is sound"):
        merge_captures(spark, _make_capture_files_df(spark, [(1, "a", CUT)]), out)


def test_upsert_is_idempotent_and_independent_of_batching(spark, tmp_path):
    fetches = [
        (1, "a", GOOD),
        (2, "b", CUT),
        (3, "c", b""),
        (4, "b", b"x"),
        (5, "a", pcap([])),
        (6, "b", GOOD),
        (7, "c", CUT),
    ]
    fetches += [(8, "b", pcap([]))]
    valid_digest, empty_digest = (
        hashlib.sha256(content).hexdigest() for content in (GOOD, b"")
    )
    expected = [
        ("a", 1, 2, "good", valid_digest),
        ("b", 6, 4, "repaired", valid_digest),
        ("c", 3, 2, "damaged", empty_digest),
    ]
    assert_same_rows(
        upsert_captures(
            spark, _make_capture_files_df(spark, fetches), str(tmp_path / "once")
        ),
        expected,
    )
    for batch in (fetches[:4], fetches[4:], fetches[4:], fetches[:4]):
        store_df = upsert_captures(
            spark, _make_capture_files_df(spark, batch), str(tmp_path / "batched")
        )
    assert_same_rows(store_df, expected)
    copies_df = spark.read.parquet(str(tmp_path / "batched/copies"))
    assert collect_rows(copies_df.filter("fetch_id = 6").select("file_bytes")) == [
        (GOOD,)
    ]


def test_upsert_accepts_refetched_directories(spark, tmp_path, out):
    upsert_captures(
        spark, write_files(tmp_path / "first", {"x/a.pcap": CUT, "b.pcap": GOOD}), out
    )
    refetch_dir = write_files(tmp_path / "second", {"x/a.pcap": GOOD})
    for _ in range(2):
        store_df = upsert_captures(spark, refetch_dir, out)
    assert_same_rows(
        store_df.select("file_path", "fetches", "state"),
        [("x/a.pcap", 2, "repaired"), ("b.pcap", 1, "good")],
    )


def test_corrupt_refetch_does_not_overwrite_valid_capture(spark, tmp_path, out):
    large_capture = pcap([(i, bytes([i]) * 60_000) for i in range(10)])
    for content in (large_capture, large_capture[:-1]):
        store_df = upsert_captures(
            spark, write_files(tmp_path / "in", {"a.pcap": content}), out
        )
    assert_same_rows(store_df.select("fetches", "state"), [(2, "good")])
    parts = (
        read_stored_captures(spark, out)
        .filter("file_path = 'a.pcap'")
        .orderBy("part_no")
        .collect()
    )
    assert (
        len(parts) == 3 and b"".join(part.file_bytes for part in parts) == large_capture
    )
