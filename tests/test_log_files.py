"""Tests for log archives and index dumps. All files, including the corrupt ones, are synthetic."""

import gzip
import json
import tracemalloc
import zlib
from pathlib import Path

import pytest

from tests.building import (
    read_table_rows,
    table,
    write_files,
    read_csv_output,
    read_json_output,
)
from tests.comparing import assert_same_rows
from wiresift.errors import InputError
from wiresift.plans.log_files import (
    audit_log_archives,
    export_index_dumps,
    merge_log_archives,
)
from wiresift.queries import logs
from wiresift.sources.index_dumps import _iter_chunk_rows

VALID_GZIP = gzip.compress(b'{"a":1}\n' * 50)
LARGE_LOG_LINES = [json.dumps({"n": str(number**9)}) for number in range(20_000)]
ARCHIVES = {
    "a split.gz": gzip.compress(b'{"a":1}\r\n\r\n{"b"')
    + gzip.compress(b':"\xff"}\n{torn\r\r\nlast\r'),
    "b/cut.gz": VALID_GZIP[:-5],
    "c_checksum.gz": VALID_GZIP[:-8] + bytes(4) + VALID_GZIP[-4:],
    "d_trailing.gz": VALID_GZIP + b"\0",
    "e_plain.gz": b"{}\n",
    "f_zero.gz": b"",
    "g_nothing.gz": gzip.compress(b""),
    "h_long.gz": gzip.compress("\r\n".join(LARGE_LOG_LINES).encode() + b"\n"),
}


def test_audit_distinguishes_corruption_types(spark, tmp_path, out):
    audit_rows = (
        audit_log_archives(spark, write_files(tmp_path / "in", ARCHIVES), out)
        .orderBy("file_path")
        .collect()
    )
    null_counts = (None, None, None)
    expected = [
        ("ok", 5, 1, 2),
        *[("corrupt", *null_counts)] * 3,
        ("not_gzip", *null_counts),
        ("empty", *null_counts),
    ]
    assert [row[2:] for row in audit_rows] == [
        *expected,
        ("ok", 0, 0, 0),
        ("ok", len(LARGE_LOG_LINES), 0, 0),
    ]
    assert read_json_output(f"{out}/audit.json") == {"good_files": 3, "bad_files": 5}


def test_merge_preserves_order_and_overwrites_outputs(
    spark, either_join, tmp_path, out
):
    input_dir = write_files(tmp_path / "in", ARCHIVES)
    expected = ['{"a":1}', "", '{"b":"�"}', "{torn\r", "last\r", *LARGE_LOG_LINES]
    for _ in range(2):
        merged_df = merge_log_archives(spark, input_dir, out)
    assert_same_rows(merged_df.select("merged_no", "line_text"), enumerate(expected, 1))
    written = b"".join(
        part.read_bytes() for part in sorted(Path(out, "merged_log").glob("part-*"))
    )
    assert written.decode() == "\n".join(expected) + "\n"
    assert len(read_csv_output(f"{out}/failed_files")) == 5


def test_merge_fails_without_output_when_no_file_is_valid(spark, tmp_path, out):
    with pytest.raises(InputError, match="None of the 1"):
        merge_log_archives(
            spark, write_files(tmp_path / "in", {"cut.gz": VALID_GZIP[:20]}), out
        )
    assert not Path(out).exists()


def _is_json_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_stored_archives_match_reference_reader(spark, data_dir):
    expected_merge, expected_audit = [], []
    for file in sorted(
        read_table_rows(data_dir, "log_archives"), key=lambda file: file["file_path"]
    ):
        try:
            text = gzip.decompress(file["file_bytes"] or b"empty").decode(
                errors="replace"
            )
        except (OSError, EOFError, zlib.error):
            continue
        *terminated_lines, remainder = text.split("\n")
        lines = [line.removesuffix("\r") for line in terminated_lines] + [
            remainder
        ] * bool(remainder)
        expected_merge += [
            (file["file_path"], line_no, len(expected_merge) + line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]
        non_blank = [line for line in lines if line.strip(" \t\r")]
        expected_audit.append(
            (
                file["file_path"],
                len(lines),
                len(lines) - len(non_blank),
                sum(not _is_json_object(line) for line in non_blank),
            )
        )
    assert_same_rows(logs.log_archive_merge(spark, data_dir), expected_merge)
    assert_same_rows(
        logs.log_archive_audit(spark, data_dir)
        .filter("status = 'ok'")
        .drop("size_bytes", "status"),
        expected_audit,
    )


def test_export_unwraps_documents_from_search_hits(spark, tmp_path, out):
    document = {"type": "trap", "dest_port": "22", "geo": {"zone": "Z1"}}
    elements = [
        None,
        {"_id": "h1", "_source": document},
        {"_id": 2, "_source": None},
        7,
        {"dest_port": "any"},
    ]
    files = {
        "a.json": json.dumps(elements, indent=2),
        "b.json": "[]",
        "c.json": "[{}",
        "d.json": "{}",
        "e.json": "[{}][]",
    }
    actual_df = export_index_dumps(spark, write_files(tmp_path / "in", files), out)
    assert_same_rows(
        actual_df.select("element_no", "hit_id", "doc_type", "dest_port"),
        [(2, "h1", "trap", 22), (5, None, None, None)],
    )
    written = [
        json.loads(line)
        for part in Path(out, "documents").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert written == [document, {"dest_port": "any"}]
    assert read_json_output(f"{out}/export.json") == {
        "documents": 2,
        "unreadable_files": 3,
    }


def test_large_dump_is_read_in_chunks(spark, tmp_path, out):
    elements = [
        (
            {"dest_port": n, "note": "],{" * (n % 50 if n != 77 else 70_000)}
            if n % 9
            else 123456
        )
        for n in range(5000)
    ]
    text = json.dumps(elements, indent=1)
    files = {
        "whole.json": text,
        "cut.json": text[:-1],
        "comma.json": text[:-1] + ",]",
        "empty.json": "",
    }
    actual_df = export_index_dumps(spark, write_files(tmp_path / "in", files), out)
    assert_same_rows(
        actual_df.select("element_no", "dest_port"),
        [(n + 1, n) for n in range(5000) if n % 9],
    )
    assert read_json_output(f"{out}/export.json")["unreadable_files"] == 3


@pytest.mark.parametrize(
    "element", ["NaN", "1" * 2000], ids=["no JSON", "refused by Spark alone"]
)
def test_invalid_element_rejects_entire_dump_from_directory_or_table(
    spark, tmp_path, out, element
):
    text = f"[{'{},' * 1200}{element}{',{}' * 1299}]"
    dumps_df = table(spark, "index_dumps", [{"file_path": "a.json", "file_text": text}])
    for source in (write_files(tmp_path / "in", {"a.json": text}), dumps_df):
        assert export_index_dumps(spark, source, out).count() == 0
        assert read_json_output(f"{out}/export.json") == {
            "documents": 0,
            "unreadable_files": 1,
        }


@pytest.mark.parametrize("start", [b'[{"a": oops},', b"[{} {},", b'["open\n,', b"[] "])
def test_dump_with_malformed_start_is_rejected_in_bounded_memory(start):
    file = {
        "file_path": "a.json",
        "file_bytes": start + b'{"a": 1},\n' * 2_000_000 + b"{}]",
    }
    tracemalloc.start()
    rows = list(_iter_chunk_rows(file))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == [("a.json", 0, "")] and peak_bytes < 1 << 20
