"""Read labelled flow datasets: CSV files that differ in header spelling, column order and encoding.

Spark's CSV reader applies one header and one encoding to all files. Instead, each task streams its files
and aligns their cells to a common list of columns; Spark expressions then cast the cells to their types.
"""

import codecs
import csv
import io
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import aliased_columns
from wiresift.schemas import LABELLED_FLOW
from wiresift.sources.files import (
    READ_BUFFER_BYTES,
    FileRow,
    Source,
    buffered,
    flat_map_files,
    list_files,
    open_file,
)

NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*\z"
MAX_COLUMNS = 10_000
# A longer cell can only be caused by an unclosed quote.
MAX_CELL_CHARACTERS = 1 << 22
RECORD_KEY = ["file_path", "record_no"]

# Replaces a bare CR during parsing. This is safe because decoded text never contains a lone surrogate.
LONE_CR_PLACEHOLDER = "\ud800"


def read_labelled_files(spark: SparkSession, source: Source) -> DataFrame:
    return list_files(spark, source, r"\.csv$")


def _detect_encoding(file: FileRow) -> str:
    with open_file(file) as stream:
        try:
            for _ in codecs.iterdecode(
                iter(partial(stream.read, READ_BUFFER_BYTES), b""), "utf-8"
            ):
                pass
        except UnicodeDecodeError:
            return "latin-1"
    return "utf-8-sig"


def _iter_records(file: FileRow) -> Iterator[list[str]]:
    """Yield the cells of each non-empty record, header first. Decode as UTF-8 if valid, otherwise as Latin-1."""
    csv.field_size_limit(MAX_CELL_CHARACTERS)
    with io.TextIOWrapper(
        buffered(open_file(file)), _detect_encoding(file), newline="\n"
    ) as lines:
        reader = csv.reader(
            line.replace("\r", LONE_CR_PLACEHOLDER).replace(
                f"{LONE_CR_PLACEHOLDER}\n", "\r\n"
            )
            for line in lines
        )
        try:
            yield from (
                [cell.replace(LONE_CR_PLACEHOLDER, "\r") for cell in cells]
                for cells in reader
                if cells
            )
        except csv.Error as error:
            raise InputError(
                f"{file['file_path']} has an unclosed quote before line {reader.line_num}."
            ) from error


def _normalize_header(header: Sequence[str]) -> list[str]:
    return [name.strip().lower().replace(" ", "_") for name in header]


def _iter_header_row(file: FileRow) -> Iterator[tuple]:
    yield file["file_path"], _normalize_header(next(_iter_records(file), []))


def _iter_record_rows(wanted: Sequence[str], file: FileRow) -> Iterator[tuple]:
    records = _iter_records(file)
    header = next(records, [])
    names = _normalize_header(header)
    column_indices = [
        names.index(name) if name in names else len(names) for name in wanted
    ]
    for record_no, cells in enumerate(records, 1):
        reject_reason = (
            "repeated_header"
            if cells == header
            else "too_many_cells" if len(cells) > len(header) else None
        )
        if not reject_reason:
            cells = [
                cells[index] if index < len(cells) else None for index in column_indices
            ]
        yield file["file_path"], record_no, reject_reason, cells


def read_headers(files_df: DataFrame) -> DataFrame:
    """Return each file's normalized column ``names``: trimmed, lowercased and with spaces replaced by underscores."""
    return flat_map_files(
        files_df, _iter_header_row, "file_path string, names array<string>"
    )


def column_names(headers_df: DataFrame) -> list[str]:
    """Return the sorted distinct column names from ``read_headers``, excluding empty names and the record key."""
    rows = (
        headers_df.selectExpr("explode(names) AS name").distinct().take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise InputError(
            f"The files have more than {MAX_COLUMNS} different column names; do they all have a header?"
        )
    return sorted(row.name for row in rows if row.name and row.name not in RECORD_KEY)


def read_csv_records(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read all records with ``cells`` aligned to ``names``; records with a ``problem`` keep their original cells."""
    schema = "file_path string, record_no bigint, problem string, cells array<string>"
    return flat_map_files(files_df, partial(_iter_record_rows, names), schema)


def cast_cell(cell_expr: str, data_type: str) -> str:
    """Build SQL that casts a cell to ``data_type``, returning null if it is empty, unparseable or NaN."""
    if data_type == "string":
        return f"nullif({cell_expr}, '')"
    if data_type == "double":
        return f"if({cell_expr} RLIKE r'{NUMBER_PATTERN}', try_cast({cell_expr} AS double), NULL)"
    return rf"try_cast(regexp_replace({cell_expr}, r'\.0*\s*\z', '') AS {data_type})"


def cast_records(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast valid ``read_csv_records`` rows to one column per name: numeric for port and measures, otherwise string."""
    cast_exprs = {
        name: cast_cell(f"get(cells, {index})", LABELLED_FLOW.get(name, "string"))
        for index, name in enumerate(names)
    }
    return records_df.filter("problem IS NULL").select(
        *RECORD_KEY, *aliased_columns(**cast_exprs)
    )
