"""Exact character, word, line and repetition counts per text, used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wiresift.llm.frames import sanitized_text
from wiresift.llm.texts import (
    SLICE_BYTES,
    WORD_PATTERN,
    dictionary_encode,
    map_text_batches,
    raw_bytes,
    split_words,
)

# The byte values counted for each character statistic. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in b" \t\n\v\f\r" and not 0x80 <= byte < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".!?",
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}
STATISTICS = [
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
]
REPEAT_WINDOW = 3


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = raw_bytes(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for start in range(0, len(data), SLICE_BYTES):
        stop = start + SLICE_BYTES
        bin_indices = (
            np.repeat(np.arange(len(texts)) * 256, np.diff(offsets.clip(start, stop)))
            + data[start:stop]
        )
        histograms += np.bincount(bin_indices, minlength=histograms.size).reshape(
            histograms.shape
        )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in COUNTED_BYTES.items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN.removesuffix("+"))
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids, _ = dictionary_encode(lines.flatten().filter(has_word))
    line_counts = np.bincount(text_indices, minlength=len(texts))
    distinct_counts = np.bincount(
        np.unique(line_ids * len(texts) + text_indices) % len(texts),
        minlength=len(texts),
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    # A term is a (word, text) pair, so n-grams from different texts never match.
    term_ids, term_keys = dictionary_encode(
        dictionary_encode(words)[0] * len(texts) + text_indices
    )
    term_text_indices = term_keys.to_numpy() % len(texts)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, term_text_indices, np.bincount(term_ids))

    ngram_ids = term_ids
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids, _ = dictionary_encode(
            ngram_ids[:-1] * len(term_keys) + term_ids[offset:]
        )
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeated_ngram = np.zeros(len(term_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True
    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "n_distinct_words": np.bincount(term_text_indices, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_ngram], minlength=len(texts)
        ),
    }


def _compute_all_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    return _count_characters(texts) | _count_lines(texts) | _count_words(texts)


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the ``text`` column. All values are 0 for null or empty text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_top_word`` is the count of the most frequent word. ``n_repeat_words`` counts the words covered by a trigram
    that occurs more than once in the text.
    """
    return map_text_batches(
        _compute_all_counts,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        sanitized_text(),
    )
