"""SentencePiece encoding via a table of deduplicated chunks, and decoding.

SentencePiece represents whitespace with the marker U+2581. If no piece in a model has a marker after a non-marker
character, no piece can cross the start of a run of markers. A text can then be split into chunks, each a run of
markers plus the following word, and each chunk encoded independently: once per corpus instead of once per occurrence.
"""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from sentencepiece import SentencePieceProcessor

from wiresift.errors import InputError
from wiresift.llm.chunk_table import BLOCK_BYTES, ChunkTable
from wiresift.llm.frames import unnest_columns_without_text, nest_columns_without_text
from wiresift.llm.texts import to_binary_array, sizes_to_offsets, raw_bytes
from wiresift.schemas import to_ddl

MARKER = "▁"
MARKER_BYTES = MARKER.encode()
DEFAULT_MODEL = "piece_bpe_32k.model"


def load_tokenizer(path: str | Path | None = None) -> SentencePieceProcessor:
    """Load a model, by default from ``$TOKENIZER_DIR``, and validate that it supports chunk-by-chunk encoding.

    The model is serialized with the tasks, so executors do not need access to the file.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = SentencePieceProcessor(model_proto=path.read_bytes())
    validate_word_boundaries(model.id_to_piece(list(range(model.vocab_size()))))
    if model.normalize("a") != f"{MARKER}a":
        raise InputError(
            f"The model {path.name} does not put a marker before the first word."
        )
    return model


def validate_word_boundaries(pieces: list[str]) -> None:
    """Raise ``InputError`` if any piece crosses a word boundary."""
    if invalid_pieces := [piece for piece in pieces if MARKER in piece.lstrip(MARKER)]:
        raise InputError(
            f"Pieces such as {invalid_pieces[0]!r} cross white space, so words cannot be segmented alone."
        )


def _split_at_markers(
    model: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    normalised = [
        model.normalize(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    data, offsets = raw_bytes(pa.array(normalised, pa.large_binary()))
    markers = np.flatnonzero(data == MARKER_BYTES[0])
    markers = markers[
        (data[markers + 1] == MARKER_BYTES[1]) & (data[markers + 2] == MARKER_BYTES[2])
    ]
    follows_marker = np.diff(markers, prepend=0) == len(MARKER_BYTES)
    chunk_starts = markers[~follows_marker | np.isin(markers, offsets)]
    return to_binary_array(data, np.append(chunk_starts, len(data))), np.diff(
        np.searchsorted(chunk_starts, offsets)
    )


def _token_id_dtype(model: SentencePieceProcessor) -> np.dtype:
    return np.min_scalar_type(model.vocab_size())


def _encode_chunks(model: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Encode each chunk as token ids. The model prepends the leading marker itself, except for empty input."""
    stripped_chunks = [
        chunk.removeprefix(MARKER_BYTES)
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
    ids = [
        chunk_ids or [model.piece_to_id(MARKER)]
        for chunk_ids in model.encode(stripped_chunks, num_threads=1)
    ]
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids), _token_id_dtype(model)),
        sizes_to_offsets(list(map(len, ids))),
    )


def _decode_batch(model: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    texts = (
        model.decode(ids.values.drop_null().to_numpy()) or "" if ids.is_valid else None
        for ids in id_lists
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceProcessor,
    add_end: bool = True,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``ids``: the exact token ids of the full text, followed by the EOS id if ``add_end``.

    ``round_trip`` also decodes the ids into a ``decoded`` column, avoiding the second Python worker that
    ``decode_pieces`` needs.

    A null or empty text yields only the EOS id. Every row is encoded, including duplicates and rows with null
    columns, and texts are never truncated. An existing ``ids`` column is overwritten; empty input returns no rows.
    """

    def concatenate_ids(values: pa.Array, lengths: np.ndarray) -> dict[str, pa.Array]:
        data, offsets = raw_bytes(values)
        ids = data.view(_token_id_dtype(model))
        text_offsets = offsets[sizes_to_offsets(lengths)] // ids.itemsize
        if add_end:
            ids = np.insert(ids, text_offsets[1:], model.eos_id())
            text_offsets = text_offsets + np.arange(len(text_offsets))
        id_lists = pa.ListArray.from_arrays(text_offsets, ids.astype(np.int32))
        return {"ids": id_lists} | (
            {"decoded": _decode_batch(model, id_lists)} if round_trip else {}
        )

    table = ChunkTable.of(
        nest_columns_without_text(docs, counted=lit(False)),
        partial(_split_at_markers, model),
        block_bytes,
    )
    output_schema = {"ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    return unnest_columns_without_text(
        table.join_back(
            partial(_encode_chunks, model), concatenate_ids, to_ddl(output_schema)
        ),
        *output_schema,
    )


def decode_pieces(ids: Column | str, model: SentencePieceProcessor) -> Column:
    """Decode token ids to text. A null array returns null; null elements and control ids such as EOS are skipped."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(model, id_lists)

    return arrow_udf(decode, "string")(ids)
