"""Look up a value for every word-like chunk in a corpus without exploding to one row per occurrence.

Texts are grouped into size-bounded, dictionary-encoded blocks: each stores its distinct chunks, and its texts as
indices into that dictionary. Only the dictionaries are hash-partitioned into buckets, so even the most frequent
word is shuffled once per block. Each bucket's task holds that bucket's distinct chunks and their values. Its
responses are joined back by index to the blocks, which are stored in a bucketed table and never shuffled. The
bucket count scales with the measured vocabulary size, so each task's share is bounded regardless of session config.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from wiresift.llm.frames import ROW_COLUMN
from wiresift.llm.texts import (
    SLICE_BYTES,
    byte_lengths,
    to_binary_array,
    sizes_to_offsets,
    raw_bytes,
    slice_by_size,
)
from wiresift.storage import new_scratch_path

# Maps texts to a flat, ordered array of chunks and the chunk count per text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
# Maps a flat array of chunk values and the chunk count per text to result columns.
Finalizer = Callable[[pa.Array, np.ndarray], Mapping[str, Any]]

BLOCK_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 128
MIN_BUCKET_ENTRIES = 50_000
# A task needs about 200 MB per million distinct chunks in its bucket.
MAX_BUCKET_CHUNKS = 2_000_000
ENTRIES_PER_MERGE = 1 << 20
CHUNKS_PER_BATCH = 1 << 17
NEW_CHUNKS_PER_BATCH = 1 << 14
MAX_TABLE_BUCKETS = 100_000
BLOCK_FIELDS = "rows binary, lengths binary, positions binary, chunks binary, counts binary, entries bigint"
REQUEST_FIELDS = (
    "bucket bigint, block bigint, chunks binary, counts binary, positions binary"
)


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress integers below 2**32. Splitting into byte planes lets the high zero bytes of small values compress."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_numbers(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.ravel().view("<u4")


def _pack_values(values: pa.Array) -> bytes:
    """Serialize binary values as their count, lengths and raw bytes, then compress the result."""
    data, offsets = raw_bytes(values)
    return zstandard.compress(
        np.append(len(values), np.diff(offsets)).astype("<u4").tobytes()
        + data.tobytes()
    )


def _unpack_values(packed: pa.Scalar) -> pa.Array:
    content = zstandard.decompress(packed.as_py())
    lengths = np.frombuffer(content, "<u4", int.from_bytes(content[:4], "little"), 4)
    return to_binary_array(
        np.frombuffer(content, np.uint8)[4 + lengths.nbytes :],
        sizes_to_offsets(lengths),
    )


def _pack_rows(rows: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch({ROW_COLUMN: rows})
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _unpack_rows(packed: pa.Scalar) -> pa.Array:
    return pa.ipc.open_stream(packed.as_py()).read_next_batch()[ROW_COLUMN]


def _serialize_block(slices: list[tuple]) -> pa.RecordBatch:
    """Serialize a block to one row, sorting its dictionary by frequency and then chunk to improve compression."""
    rows, counted, lengths, encoded = zip(*slices)
    unified = pa.chunked_array(encoded).unify_dictionaries().chunks
    # The hash table used to unify dictionaries is the task's largest allocation, and Arrow would retain its pages.
    pa.default_memory_pool().release_unused()
    chunks = unified[0].dictionary
    positions = [part.indices.to_numpy() for part in unified]
    occurrences, counts = np.zeros((2, len(chunks)), np.int64)
    for indices, is_counted, sizes in zip(positions, counted, lengths):
        np.add.at(occurrences, indices, 1)
        np.add.at(counts, indices[np.repeat(is_counted, sizes)], 1)
    sort_keys = pa.record_batch({"n": occurrences, "chunk": chunks})
    order = pc.sort_indices(
        sort_keys, [("n", "descending"), ("chunk", "ascending")]
    ).to_numpy()
    ranks = np.argsort(order).astype(np.uint32)
    return pa.record_batch(
        {
            "rows": [_pack_rows(pa.concat_arrays(rows))],
            "lengths": [_pack_numbers(np.concatenate(lengths))],
            "positions": [
                _pack_numbers(np.concatenate([ranks[indices] for indices in positions]))
            ],
            "chunks": [_pack_values(chunks.take(order))],
            "counts": [_pack_numbers(counts[order])],
            "entries": [len(chunks)],
        }
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], splitter: Splitter, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    slices, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            byte_lengths(batch["text"])
            + ROW_OVERHEAD_BYTES
            + batch[ROW_COLUMN].nbytes // max(len(batch), 1)
        )
        for part in slice_by_size(sizes, min(SLICE_BYTES, block_bytes)):
            chunks, lengths = splitter(batch["text"][part])
            # Copy the rows, because a zero-copy slice would keep the whole batch's texts in memory.
            rows = batch[ROW_COLUMN].take(np.arange(part.start, part.stop))
            counted = batch["counted"][part].to_numpy(zero_copy_only=False)
            slices.append((rows, counted, lengths, pc.dictionary_encode(chunks)))
            if (
                buffered_bytes := buffered_bytes + int(sizes[part].sum())
            ) >= block_bytes:
                yield _serialize_block(slices)
                slices, buffered_bytes = [], 0
    if slices:
        yield _serialize_block(slices)


def _requests(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split each block's dictionary into one lookup request per bucket. Positions are delta-encoded."""
    for batch in batches:
        for block_id, packed_chunks, packed_counts in zip(
            batch["block"].to_pylist(), batch["chunks"], batch["counts"]
        ):
            chunks, counts = _unpack_values(packed_chunks), _unpack_numbers(
                packed_counts
            )
            bucket_ids = (
                np.fromiter(
                    map(zlib.crc32, chunks.to_numpy(zero_copy_only=False)), np.int64
                )
                % num_buckets
            )
            order = np.argsort(bucket_ids, kind="stable")
            used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
            indices_by_bucket = np.split(order, starts[1:])
            yield pa.record_batch(
                {
                    "bucket": used_buckets,
                    "block": np.full(len(used_buckets), block_id),
                    "chunks": [
                        _pack_values(chunks.take(indices))
                        for indices in indices_by_bucket
                    ],
                    "counts": [
                        _pack_numbers(counts[indices]) for indices in indices_by_bucket
                    ],
                    "positions": [
                        _pack_numbers(np.diff(indices, prepend=0))
                        for indices in indices_by_bucket
                    ],
                }
            )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by("chunk", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"})


def _aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables, pending_entries = [], 0
    for batch in batches:
        for chunks, counts in zip(batch["chunks"], batch["counts"]):
            tables.append(
                pa.table(
                    {
                        "chunk": _unpack_values(chunks),
                        "n": _unpack_numbers(counts).astype(np.int64),
                    }
                )
            )
            if (
                pending_entries := pending_entries + len(tables[-1])
            ) >= ENTRIES_PER_MERGE:
                tables, pending_entries = [_sum_counts(tables)], 0
    if tables:
        yield from _sum_counts(tables).cast(
            pa.schema({"chunk": pa.binary(), "n": pa.int64()})
        ).to_batches()


def _resolve_lookups(
    batches: Iterator[pa.RecordBatch], value_fn: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Resolve a bucket's lookup requests. Rows with a null ``block`` hold precomputed values and must come first."""
    chunks, values = [], []
    for batch in batches:
        precomputed, requests = (
            batch[: batch["block"].null_count],
            batch[batch["block"].null_count :],
        )
        chunks.append(
            precomputed["chunks"]
            .cast(pa.large_binary())
            .take(np.arange(len(precomputed)))
        )
        values.append(
            precomputed["value"]
            .cast(pa.large_binary())
            .take(np.arange(len(precomputed)))
        )
        for part in slice_by_size(
            byte_lengths(requests["chunks"]), 4 * ENTRIES_PER_MERGE
        ):
            requested_chunks = pa.chunked_array(
                [_unpack_values(packed) for packed in requests["chunks"][part]]
            )
            distinct = requested_chunks.unique()
            uncached = distinct.filter(
                pc.invert(pc.is_in(distinct, pa.chunked_array(chunks)))
            )
            values += (
                value_fn(uncached.slice(start, NEW_CHUNKS_PER_BATCH))
                for start in range(0, len(uncached), NEW_CHUNKS_PER_BATCH)
            )
            chunks = [pa.concat_arrays([*chunks, uncached])]
            values = [pa.concat_arrays(values)]
            resolved = values[0].take(
                pc.index_in(requested_chunks, chunks[0]).combine_chunks()
            )
            offsets = sizes_to_offsets(
                [len(request) for request in requested_chunks.chunks]
            )
            packed = [
                _pack_values(resolved[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            yield requests[part].select(["block", "positions"]).append_column(
                "values", pa.array(packed)
            )


def _reassemble_block(
    block: pa.Table, responses: pa.Table
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Decode a block using its lookup responses, yielding slices of (rows, ordered chunk values, chunks per row)."""
    values = pa.array([], pa.large_binary())
    if len(responses):
        response_positions = np.concatenate(
            [np.cumsum(_unpack_numbers(deltas)) for deltas in responses["positions"]]
        )
        values = pa.concat_arrays(
            [_unpack_values(packed) for packed in responses["values"]]
        ).take(np.argsort(response_positions))
    lengths = _unpack_numbers(block["lengths"][0]).astype(np.int64)
    positions = _unpack_numbers(block["positions"][0])
    rows = _unpack_rows(block["rows"][0])
    offsets = sizes_to_offsets(lengths)
    for part in slice_by_size(lengths, CHUNKS_PER_BATCH):
        yield rows[part], values.take(
            positions[offsets[part.start] : offsets[part.stop]]
        ), lengths[part]


def _extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["chunks"]:
            yield pa.record_batch({"chunk": _unpack_values(packed).cast(pa.binary())})


def _choose_bucket_count(
    blocks_df: DataFrame, bucket_entries: int, max_chunks: int
) -> int:
    """Choose a bucket count, capped at the shuffle partition count unless distinct chunks would exceed ``max_chunks`` each."""
    spark = blocks_df.sparkSession
    total_entries = blocks_df.selectExpr("coalesce(sum(entries), 0)").first()[0]
    parallelism = min(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(total_entries / MIN_BUCKET_ENTRIES),
    )
    target_buckets = max(1, parallelism, math.ceil(total_entries / bucket_entries))
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # The number of dictionary entries is an upper bound on distinct chunks, so the count can often be skipped.
    if total_entries <= num_buckets * max_chunks:
        return num_buckets
    chunks_df = blocks_df.select("chunks").mapInArrow(_extract_chunks, "chunk binary")
    return max(
        num_buckets,
        math.ceil(
            chunks_df.agg(approx_count_distinct("chunk")).first()[0] / max_chunks
        ),
    )


def _write_bucketed_blocks(blocks_df: DataFrame) -> DataFrame:
    """Write blocks to shared scratch storage as a bucketed table, so joins on ``block`` do not shuffle them."""
    spark = blocks_df.sparkSession
    table_name = f"chunk_blocks_{uuid.uuid4().hex}"
    writer = blocks_df.write.bucketBy(
        min(2 * blocks_df.rdd.getNumPartitions() + 1, MAX_TABLE_BUCKETS), "block"
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "chunk-blocks"),
        compression="none",
    )
    bucketed_df = spark.table(table_name)
    # This drops only the catalog entry. The files remain, and the resolved DataFrame can still read them.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@dataclass(frozen=True)
class ChunkTable:
    """Encoded corpus blocks, materialized so that requests and responses stay consistent across task retries."""

    blocks: DataFrame
    row: StructField
    buckets: int

    @classmethod
    def of(
        cls,
        texts_df: DataFrame,
        splitter: Splitter,
        block_bytes: int = BLOCK_BYTES,
        bucket_entries: int = MIN_BUCKET_ENTRIES,
        max_bucket_chunks: int = MAX_BUCKET_CHUNKS,
    ) -> "ChunkTable":
        """Build a table by splitting ``text``. Struct ``row`` is passed through; ``counted`` flags texts for ``counts``.

        Once all cores are in use, each bucket targets ``bucket_entries`` dictionary entries. Larger buckets need
        more memory, but their requests compress better.
        """
        blocks_df = texts_df.mapInArrow(
            lambda batches: _build_blocks(batches, splitter, block_bytes), BLOCK_FIELDS
        )
        bucketed_df = _write_bucketed_blocks(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )
        return cls(
            bucketed_df,
            texts_df.schema[ROW_COLUMN],
            _choose_bucket_count(bucketed_df, bucket_entries, max_bucket_chunks),
        )

    def _requests(self) -> DataFrame:
        num_buckets = self.buckets
        dictionaries_df = self.blocks.where("entries > 0").select(
            "block", "chunks", "counts"
        )
        return dictionaries_df.mapInArrow(
            lambda batches: _requests(batches, num_buckets), REQUEST_FIELDS
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.buckets, col("bucket").cast("int"))

    def counts(self) -> DataFrame:
        """Return each distinct binary ``chunk`` and its occurrence count ``n`` across texts flagged as ``counted``."""
        partial_counts_df = self._by_bucket(
            self._requests().select("bucket", "chunks", "counts")
        )
        return partial_counts_df.mapInArrow(
            _aggregate_counts, "chunk binary, n bigint"
        ).where("n > 0")

    def join_back(
        self,
        value_fn: Callable[[pa.Array], pa.Array],
        finalizer: Finalizer,
        result_ddl: str,
        precomputed_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return each text's ``row`` and the ``result_ddl`` columns that ``finalizer`` derives from its chunk values.

        Values are binary and come from ``precomputed_df`` (``chunk``, ``value``), falling back to ``value_fn``,
        which is evaluated once per distinct chunk in the corpus.
        """
        result_schema = StructType.fromDDL(result_ddl)
        arrow_fields = list(to_arrow_type(result_schema))

        def finalize_slice(
            rows: pa.Array, values: pa.Array, lengths: np.ndarray
        ) -> pa.RecordBatch:
            results = finalizer(values, lengths)
            columns = {
                field.name: pa.array(results[field.name], field.type)
                for field in arrow_fields
            }
            return pa.record_batch({ROW_COLUMN: rows} | columns)

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                starmap(finalize_slice, _reassemble_block(block, responses))
            )

        requests_df = (
            self._requests()
            .drop("counts")
            .withColumn("value", lit(None).cast("binary"))
        )
        if precomputed_df is not None:
            values_df = precomputed_df.selectExpr(
                f"crc32(chunk) % {self.buckets} AS bucket", "chunk AS chunks", "value"
            )
            requests_df = requests_df.unionByName(values_df, allowMissingColumns=True)
        responses_df = self._by_bucket(requests_df).sortWithinPartitions("block")
        responses_df = responses_df.mapInArrow(
            lambda batches: _resolve_lookups(batches, value_fn),
            "block bigint, positions binary, values binary",
        )
        texts_df = self.blocks.select("block", "rows", "lengths", "positions")
        cogrouped = texts_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            finalize_block, StructType([self.row, *result_schema])
        )
