"""Read search index dumps. Each file is a single JSON array of documents or of search hits that wrap them."""

import io
import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import aliased_columns, with_columns_evaluated_once
from wiresift.functions.json_fields import JsonFields, parse_json_column
from wiresift.sources.files import (
    LARGE_ROWS_PER_BATCH,
    READ_BUFFER_BYTES,
    FileRow,
    Source,
    buffered,
    flat_map_files,
    list_files,
    open_file,
)

HIT = JsonFields("hit", ["_id", "_source"])
DOCUMENT = JsonFields(
    "fields", ["@timestamp", "type", "src_ip", "dest_ip", "dest_port"]
)

ELEMENTS_PER_CHUNK = 1000
# Spark's size limit for a single JSON value.
MAX_ELEMENT_CHARACTERS = 128 << 20
# The length of an escaped surrogate pair.
MAX_TOKEN_LENGTH = 12
NEXT_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*(.?)[ \t\r\n]*", re.DOTALL)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _may_be_truncated(error: json.JSONDecodeError) -> bool:
    """Return whether more input could fix the error: it is in an unterminated string or near the buffer's end."""
    return (
        error.msg.startswith("Unterminated string")
        or error.pos >= len(error.doc) - MAX_TOKEN_LENGTH
    )


def _iter_array_elements(file: FileRow) -> Iterator[str]:
    """Stream the raw text of each element of a JSON array; raise ValueError if the file is not a valid array."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    with io.TextIOWrapper(buffered(open_file(file)), "utf-8-sig", "replace") as stream:
        buffer = stream.read(READ_BUFFER_BYTES)
        delimiter = NEXT_DELIMITER_PATTERN.match(buffer)
        if delimiter[1] != "[":
            raise ValueError("not an array")
        start = delimiter.end()
        if buffer.startswith("]", start):
            delimiter = NEXT_DELIMITER_PATTERN.match(buffer, start)
        while delimiter[1] != "]":
            try:
                end = decoder.raw_decode(
                    buffer, NEXT_DELIMITER_PATTERN.match(buffer, start).start(1)
                )[1]
                if (delimiter := NEXT_DELIMITER_PATTERN.match(buffer, end))[1] not in (
                    ",",
                    "]",
                ):
                    raise json.JSONDecodeError(
                        "no comma after an element", buffer, delimiter.start(1)
                    )
            except json.JSONDecodeError as error:
                if (
                    not _may_be_truncated(error)
                    or len(buffer) - start > MAX_ELEMENT_CHARACTERS
                ):
                    raise
                if not (
                    next_chunk := stream.read(
                        max(READ_BUFFER_BYTES, len(buffer) - start)
                    )
                ):
                    raise
                buffer, start = buffer[start:] + next_chunk, 0
            else:
                yield buffer[start:end]
                start = delimiter.end()
        trailing_chunks = chain(
            [buffer[delimiter.end() :]],
            iter(partial(stream.read, READ_BUFFER_BYTES), ""),
        )
        if any(chunk.strip(" \t\r\n") for chunk in trailing_chunks):
            raise ValueError("text after the array")


def _iter_chunk_rows(file: FileRow) -> Iterator[tuple]:
    try:
        element_count = sum(1 for _ in _iter_array_elements(file))
    except (ValueError, RecursionError):
        yield file["file_path"], 0, ""
        return
    for offset, chunk in zip(
        range(0, element_count, ELEMENTS_PER_CHUNK),
        batched(_iter_array_elements(file), ELEMENTS_PER_CHUNK),
    ):
        yield file["file_path"], offset, f"[{','.join(chunk)}]"


def read_dumps(spark: SparkSession, source: Source) -> DataFrame:
    """Read dumps as ``file_text``. Files under a path may be huge, so validate and split them into smaller arrays."""
    if isinstance(source, DataFrame):
        return source.selectExpr("*", "0L AS elements_before")
    schema = "file_path string, elements_before bigint, file_text string"
    return flat_map_files(
        list_files(spark, source, r"\.json$"),
        _iter_chunk_rows,
        schema,
        batch_rows=LARGE_ROWS_PER_BATCH,
    )


def explode_dumps(files_df: DataFrame) -> DataFrame:
    """Explode dumps into one row per array element, keeping one row for each file without elements.

    ``readable`` indicates whether the file is a single complete JSON array. ``document`` is the JSON text of the
    element's source document, or null if that is not an object.
    """
    elements_df = parse_json_column(
        files_df, "file_text", "array<variant>", "dump"
    ).selectExpr(
        "file_path",
        "elements_before",
        "dump IS NOT NULL AS readable",
        "posexplode_outer(dump) AS (position, element)",
    )
    hits_df = with_columns_evaluated_once(
        elements_df, hit=f"try_cast(element AS {HIT.layout})"
    )
    source_expr = f"coalesce({HIT.value('_source')}, element)"
    return with_columns_evaluated_once(
        hits_df,
        fields=f"try_cast({source_expr} AS {DOCUMENT.layout})",
        text=f"to_json({source_expr})",
    ).select(
        "file_path",
        *aliased_columns(
            element_no="elements_before + position + 1",
            hit_id=HIT.text("_id"),
            ts=DOCUMENT.instant("@timestamp"),
            doc_type=DOCUMENT.text("type"),
            src_ip=DOCUMENT.text("src_ip"),
            dest_ip=DOCUMENT.text("dest_ip"),
            dest_port=DOCUMENT.number("dest_port", "int"),
            document="if(startswith(text, '{'), text, NULL)",
        ),
        "readable",
    )
