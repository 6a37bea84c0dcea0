"""Arrow and NumPy helpers for text columns, processed in chunks to limit memory usage per task."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string array. The array must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the items between each pair of consecutive offsets into one binary value."""
    buffers = [
        offsets.astype(np.int64) * items.itemsize,
        np.ascontiguousarray(items).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``WORD_PATTERN`` in order, and the index of the text that each came from."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.flatten()
    non_empty = byte_lengths(words) > 0
    return words.filter(non_empty), pc.list_parent_indices(tokens).to_numpy()[non_empty]


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return a zero-based code for each value, and the dictionary that maps codes back to values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def map_text_batches(
    func: Callable[[pa.Array], Mapping[str, Any]], schema_ddl: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of non-null texts and return a struct column matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(texts: pa.Array) -> pa.Array:
        result = func(texts)
        values = [pa.array(result[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(values, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(texts[chunk])
                for chunk in slice_by_size(byte_lengths(texts), SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return arrow_udf(process_batch, schema).asNondeterministic()(text)
