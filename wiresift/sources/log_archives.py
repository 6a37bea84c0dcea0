"""Read rotated gzip logs, verifying each file before using any of its lines.

Spark's text reader either fails on a corrupt file or silently keeps its readable prefix. Here a file
is valid only if it consists of complete gzip members with correct checksums.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import aliased_columns
from wiresift.operators.joins import join_lookup
from wiresift.operators.ordering import running_totals
from wiresift.sources.files import (
    LARGE_ROWS_PER_BATCH,
    READ_BUFFER_BYTES,
    FileRow,
    Source,
    flat_map_files,
    list_files,
    open_file,
)
from wiresift.storage import materialize

GZIP_MAGIC = bytes.fromhex("1f8b")
GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS


def _decompress(stream: pa.NativeFile) -> Iterator[bytes]:
    decompressor = None
    while data := stream.read(READ_BUFFER_BYTES):
        while data:
            decompressor = decompressor or zlib.decompressobj(GZIP_WINDOW_BITS)
            yield decompressor.decompress(data)
            data = decompressor.unused_data
            if decompressor.eof:
                decompressor = None
    if decompressor:
        raise zlib.error("the last member is incomplete")


def _iter_line_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield chunks of complete, LF-separated lines without a trailing newline."""
    remainder = b""
    for data in _decompress(stream):
        lines, newline, remainder = (remainder + data).rpartition(b"\n")
        if newline:
            yield lines.replace(b"\r\n", b"\n").removesuffix(b"\r")
    if remainder:
        yield remainder


def _iter_status_row(file: FileRow) -> Iterator[tuple]:
    with open_file(file) as stream:
        size, line_count = stream.size(), None
        if stream.read(2) != GZIP_MAGIC:
            status = "not_gzip" if size else "empty"
        else:
            stream.seek(0)
            try:
                status = "ok"
                line_count = sum(
                    chunk.count(b"\n") + 1 for chunk in _iter_line_chunks(stream)
                )
            except zlib.error:
                status = "corrupt"
    yield file["file_path"], size, status, line_count


def _iter_chunk_rows(file: FileRow) -> Iterator[tuple]:
    line_no = 1
    with open_file(file) as stream:
        for chunk in _iter_line_chunks(stream):
            yield file["file_path"], file.get("lines_before", 0), line_no, chunk.decode(
                errors="replace"
            )
            line_no += chunk.count(b"\n") + 1


def read_archives(spark: SparkSession, source: Source) -> DataFrame:
    return list_files(spark, source, r"\.gz$")


def verify_archives(files_df: DataFrame) -> DataFrame:
    """Return each file's size, status ('empty', 'not_gzip', 'corrupt' or 'ok') and, if valid, line count."""
    schema = "file_path string, size_bytes bigint, status string, line_count bigint"
    return materialize(flat_map_files(files_df, _iter_status_row, schema))


def _read_lines(
    files_df: DataFrame, valid_df: DataFrame, in_order: bool = False
) -> DataFrame:
    valid_files_df = join_lookup(
        files_df, valid_df, ["file_path"], "file_path", "inner"
    )
    schema = "file_path string, lines_before bigint, first_line bigint, run string"
    chunks_df = flat_map_files(
        valid_files_df, _iter_chunk_rows, schema, in_order, LARGE_ROWS_PER_BATCH
    )
    lines_df = chunks_df.selectExpr(
        "*", r"posexplode(split(run, '\n')) AS (step, line_text)"
    )
    line_number_cols = aliased_columns(
        line_no="first_line + step", merged_no="lines_before + first_line + step"
    )
    return lines_df.select("file_path", *line_number_cols, "line_text")


def read_archive_lines(files_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Read the lines of valid archives, numbered per file."""
    return _read_lines(
        files_df, status_df.filter("status = 'ok'").select("file_path")
    ).drop("merged_no")


def read_merged_lines(files_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Read the lines of valid archives, ordered and numbered globally by path. Only files are sorted, not lines."""
    valid_df, _ = running_totals(
        status_df.filter("status = 'ok'"), ["file_path"], lines_through="line_count"
    )
    return _read_lines(
        files_df,
        valid_df.select(
            "file_path", *aliased_columns(lines_before="lines_through - line_count")
        ),
        in_order=True,
    )
