"""List and read files as DataFrames.

A files DataFrame has a ``file_path`` column. Small files may include their content in ``file_bytes``; without that
column, tasks open the path and stream its content, so a file never has to fit in a single row.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wiresift.functions.expressions import columns, aliased_columns
from wiresift.operators.joins import join_lookup
from wiresift.operators.ordering import running_totals
from wiresift.session import create_small_dataframe
from wiresift.sources.tables import spread
from wiresift.storage import (
    REPLACED,
    matching_uris,
    materialize_with_metrics,
    pin_partitions,
    require_path,
)

Source = str | DataFrame
FileRow = dict[str, Any]

TASKS_PER_CORE = 4
ROWS_PER_BATCH = 8192
LARGE_ROWS_PER_BATCH = 32
READ_BUFFER_BYTES = 1 << 16

# Non-data files left by writers: checksums, the success marker, and temporary or replaced output.
IGNORED_FILES_PATTERN = rf"^(\..*\.crc|_SUCCESS|_temporary|{REPLACED})$"

# The source file and input split of a text row; row positions increase within each split of a file.
FILE_POSITION = {
    "source_file": "_metadata.file_path",
    "split_start": "_metadata.file_block_start",
}
SPLIT_KEY = "struct(xxhash64(source_file) AS file, split_start)"


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _list_entries(folder: FileRow) -> Iterator[tuple[str, bool]]:
    """Yield ``(uri, is_folder)`` for each directory entry, or for the path itself if it is a file."""
    uri = folder["file_path"].rstrip("/")
    file_system, path = _resolve_file_system(uri)
    if file_system.get_file_info(path).is_file:
        yield uri, False
    else:
        for entry in file_system.get_file_info(fs.FileSelector(path)):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield f"{uri}/{entry.base_name}", not entry.is_file


def file_name_matches(pattern: str) -> str:
    """Build a SQL predicate that searches a file's base name for a case-insensitive regex."""
    return f"substring_index(file_path, '/', -1) RLIKE r'(?i){pattern}'"


def list_files(spark: SparkSession, source: Source, pattern: str = "") -> DataFrame:
    """Recursively list the files under a path whose names match ``pattern``, including empty and hidden files.

    Tasks list the directories one level at a time, so the listing is never collected in a single process.
    """
    if isinstance(source, DataFrame):
        return source
    dirs_df = create_small_dataframe(
        spark,
        zip(matching_uris(spark, require_path(spark, source))),
        "file_path string",
    )
    file_dfs, pending_dirs = [], True
    while pending_dirs:
        entries_df = flat_map_files(
            dirs_df, _list_entries, "file_path string, is_folder boolean"
        )
        level_df, metrics = materialize_with_metrics(
            entries_df.where(f"NOT {file_name_matches(IGNORED_FILES_PATTERN)}"),
            folders="count_if(is_folder)",
        )
        file_dfs.append(
            level_df.where(f"NOT is_folder AND {file_name_matches(pattern)}").select(
                "file_path"
            )
        )
        dirs_df = level_df.where("is_folder")
        pending_dirs = metrics["folders"]
    return reduce(DataFrame.union, file_dfs)


def open_file(file: FileRow) -> pa.NativeFile:
    """Open a file inside a task, from its inline bytes if present and otherwise from its path."""
    if "file_bytes" in file:
        return pa.BufferReader(file["file_bytes"])
    file_system, path = _resolve_file_system(file["file_path"])
    return file_system.open_input_file(path)


def buffered(stream: pa.NativeFile) -> io.BufferedReader:
    return io.BufferedReader(stream, READ_BUFFER_BYTES)


def flat_map_files(
    files_df: DataFrame,
    read_rows: Callable[[FileRow], Iterable[tuple]],
    schema: str,
    in_order: bool = False,
    batch_rows: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Flat-map each file to rows in batches of at most ``batch_rows``; ``in_order`` orders the result by path."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in read_rows(file)
        )
        for chunk in batched(rows, batch_rows):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    # Spark underestimates the work behind paths and compressed bytes and would create too few partitions.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if "file_bytes" not in files_df.columns:
        max_partitions = max(
            TASKS_PER_CORE * parallelism,
            int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        files_df = files_df.repartitionByRange(
            max(1, min(files_df.count(), max_partitions)), "file_path"
        )
    elif in_order:
        files_df = files_df.repartitionByRange(
            max(parallelism, files_df.rdd.getNumPartitions()), "file_path"
        )
    if in_order:
        files_df = files_df.sortWithinPartitions("file_path")
    return files_df.mapInArrow(map_partition, spark_schema)


def add_row_numbers(
    df: DataFrame,
    global_col: str,
    per_file_col: str | None = None,
    start: int = 1,
    **first_value_exprs: str,
) -> DataFrame:
    """Add row numbers, in file order, to a scan that has the ``FILE_POSITION`` columns.

    ``first_value_exprs`` adds columns holding the first non-null value of each expression in the row's file.
    A first pass counts the rows per split. Only those counts are materialized, so downstream filters and projections
    apply before any data is copied. Rows appended to a file after that pass are left for the next read.
    """
    indexed_df = pin_partitions(df).selectExpr(
        "*", "monotonically_increasing_id() AS _position"
    )
    first_value_aggs = {
        name: f"min_by({sql}, nvl2({sql}, _position, NULL))"
        for name, sql in first_value_exprs.items()
    }
    splits_df = indexed_df.groupBy(*FILE_POSITION).agg(
        *aliased_columns(_first="min(_position)", _rows="count(*)", **first_value_aggs)
    )
    splits_df, _ = running_totals(splits_df, list(FILE_POSITION), _through="_rows")
    file_window = "OVER (PARTITION BY source_file)"
    offsets_df = splits_df.select(
        *aliased_columns(
            _split=SPLIT_KEY, _end="_first + _rows", _shift="_through - _rows - _first"
        ),
        *aliased_columns(_before=f"min(_through - _rows) {file_window}"),
        *aliased_columns(
            **{
                name: f"min_by({name}, nvl2({name}, split_start, NULL)) {file_window}"
                for name in first_value_aggs
            }
        ),
    )
    row_index_expr = "_position + _shift"
    row_number_exprs = {global_col: f"{row_index_expr} + {start}"} | (
        {per_file_col: f"{row_index_expr} - _before + 1"} if per_file_col else {}
    )
    keyed_df = spread(indexed_df, "_position").withColumns(columns(_split=SPLIT_KEY))
    return (
        join_lookup(keyed_df, offsets_df, ["_split"], "_position", "inner")
        .where("_position < _end")
        .withColumns(columns(**row_number_exprs))
        .drop("split_start", "_split", "_position", "_end", "_shift", "_before")
    )
