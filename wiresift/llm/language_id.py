"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams, and a document is a mixture of them (Lui, Lau and
Baldwin, 2014). Expectation-maximisation estimates the proportions; a language is added to the document's set only
if it raises the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from wiresift.errors import InputError
from wiresift.functions.expressions import aliased_columns
from wiresift.llm.frames import ROW_COLUMN, unnest_columns, nest_columns, sanitized_text
from wiresift.llm.texts import (
    SLICE_BYTES,
    byte_lengths,
    map_text_batches,
    slice_by_size,
)
from wiresift.storage import read_arrays, write_arrays

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# With four bytes per bucket and language, a model stays within 128 MB.
MAX_LANGUAGES = 256
# Probability mass spread uniformly over the buckets, so an unseen n-gram favours no language.
SMOOTHING = 0.02
# Each byte appears in this many n-grams, so n-grams are not independent observations.
NGRAM_OVERLAP = sum(NGRAM_ORDERS)
MIN_GAIN = 0.02
MAX_EM_ITERATIONS = 50
TOLERANCE = 1e-3

SPACE_BYTE = 0x20
NON_LETTERS_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)
)
RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted languages and their likelihood matrix (n-gram buckets by languages)."""

    languages: list[str]
    likelihoods: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(
            spark,
            path,
            languages=np.array(self.languages, str),
            likelihoods=self.likelihoods,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        arrays = read_arrays(spark, path)
        return cls(arrays["languages"].tolist(), arrays["likelihoods"])


def _count_ngrams(lowered: bytes) -> tuple[np.ndarray, np.ndarray]:
    padded = np.frombuffer(b" %b " % lowered.translate(NON_LETTERS_TO_SPACE), np.uint8)
    normalised = padded[
        np.append(True, (padded[1:] != SPACE_BYTE) | (padded[:-1] != SPACE_BYTE))
    ].tobytes()
    windows = np.ndarray(len(normalised), "<u4", normalised + bytes(3), strides=1)
    bucket_batches = (
        (
            windows[: len(normalised) - order + 1][start : start + BUCKETS]
            & 256**order - 1
        )
        * HASH_MULTIPLIER
        >> 32 - BUCKET_BITS
        for order in NGRAM_ORDERS
        for start in range(0, len(normalised) - order + 1, BUCKETS)
    )
    if len(normalised) <= BUCKETS:
        return np.unique(
            np.concatenate([windows[:0], *bucket_batches]), return_counts=True
        )
    # Count long texts in batches, accumulating into a fixed-size histogram.
    counts = sum(np.bincount(buckets, minlength=BUCKETS) for buckets in bucket_batches)
    return np.flatnonzero(counts), counts[counts > 0]


def _ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's n-gram buckets and their counts, ignoring case, ASCII digits and punctuation."""
    for row_slice in slice_by_size(byte_lengths(texts), SLICE_BYTES):
        yield from map(
            _count_ngrams,
            pc.utf8_lower(texts[row_slice]).cast(pa.large_binary()).to_pylist(),
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    histograms = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language, (buckets, counts) in zip(
            batch["language"].to_pylist(), _ngram_counts(batch["text"])
        ):
            histograms[language][buckets] += counts
    for language, histogram in histograms.items():
        nonzero = np.flatnonzero(histogram)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "n": histogram[nonzero],
            }
        )


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit n-gram profiles on rows with a ``lang`` and a ``text`` containing a letter. Rows are not deduplicated."""
    labelled_df = docs.filter("lang IS NOT NULL").select(
        *aliased_columns(lang="string(lang)"), sanitized_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"Column lang has more than {MAX_LANGUAGES} values.")
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    training_df = labelled_df.filter(col("text").rlike(r"\p{L}")).select(
        language_index.alias("language"), "text"
    )
    partial_counts_df = training_df.mapInArrow(
        _count_by_language, "language bigint, bucket bigint, n bigint"
    )
    bucket_counts = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(*aliased_columns(n="sum(n)"))
        .toArrow()
    )

    counts = np.zeros((BUCKETS, len(languages)), np.float32)
    counts[bucket_counts["bucket"].to_numpy(), bucket_counts["language"].to_numpy()] = (
        bucket_counts["n"].to_numpy()
    )
    totals = counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    observed_indices = np.flatnonzero(totals)
    likelihoods = (
        counts.take(observed_indices, axis=1)
        * ((1 - SMOOTHING) / totals[observed_indices])
        + SMOOTHING / BUCKETS
    )
    return LanguageProfiles([languages[i] for i in observed_indices], likelihoods)


def _estimate_mixture_weights(
    likelihoods: np.ndarray, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, float]:
    """Estimate mixture proportions by EM and return them with their mean log-likelihood.

    The log-likelihood is concave, so its largest partial derivative bounds the remaining gain. This allows early
    stopping when ``threshold`` is unreachable, as it is for most monolingual documents.
    """
    gradient = np.ones(likelihoods.shape[1], np.float32)
    shares = gradient / len(gradient)
    for _ in range(MAX_EM_ITERATIONS):
        shares = shares * gradient
        mixture_probs = likelihoods @ shares
        loglik = weights @ np.log(mixture_probs)
        gradient = (weights / mixture_probs) @ likelihoods
        gain_bound = np.log(gradient.max())
        if gain_bound < TOLERANCE or loglik + gain_bound < threshold:
            break
    return shares, float(loglik)


def _select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, min_gain: float
) -> tuple[list, list, float]:
    """Return the selected language indices and shares, largest share first, and the confidence in the top one."""
    total = counts.sum()
    weights = (counts / total).astype(np.float32)
    penalty = min_gain + NGRAM_OVERLAP * np.log(total) / (2 * total)
    monolingual_logliks = weights @ np.log(likelihoods)
    selected = monolingual_logliks.argmax(keepdims=True)
    shares = np.ones(1)
    loglik = float(monolingual_logliks.max())

    full_shares, full_loglik = _estimate_mixture_weights(
        likelihoods, weights, loglik + penalty
    )
    ranked = np.argsort(-full_shares, kind="stable")
    for size in range(2, len(ranked) + 1):
        if full_loglik <= loglik + penalty:
            break
        candidate_shares, candidate_loglik = _estimate_mixture_weights(
            likelihoods[:, ranked[:size]], weights, loglik + penalty
        )
        if candidate_loglik <= loglik + penalty:
            break
        selected = ranked[:size]
        shares = candidate_shares.astype(np.float64)
        loglik = candidate_loglik

    order = np.lexsort((selected, -shares))
    shares = shares[order] / shares.sum()
    unselected_log_ratios = np.delete(monolingual_logliks, selected) - (
        loglik - penalty * (len(selected) - 1)
    )
    confidence = shares[0] / (
        1 + np.exp(unselected_log_ratios * total / NGRAM_OVERLAP).sum()
    )
    return selected[order].tolist(), shares.tolist(), float(confidence)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Add ``languages`` with their shares, the primary language as ``lang_pred``, and a ``score`` from 0 to 1.

    Results depend only on the full ``text``, so duplicate rows get identical results. Each additional language
    must raise the log-likelihood by more than the Bayesian information criterion penalty plus ``min_gain`` nats
    per n-gram. The score is the primary language's share, reduced when an unselected language fits the text nearly
    as well. Ties are broken alphabetically. If the text is null or has no letters, or the profiles are empty, the
    result is 'und', 0 and no languages. Existing output columns are overwritten; empty input returns no rows.
    """
    languages = profiles.languages
    likelihoods_broadcast = docs.sparkSession.sparkContext.broadcast(
        profiles.likelihoods
    )

    def identify_batch(texts: pa.Array) -> dict[str, tuple]:
        results = []
        has_letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        for has_letter, (buckets, counts) in zip(has_letter_mask, _ngram_counts(texts)):
            if has_letter and languages:
                selected, shares, score = _select_languages(
                    likelihoods_broadcast.value.take(buckets, axis=0), counts, min_gain
                )
                results.append(
                    (
                        languages[selected[0]],
                        score,
                        [(languages[i], share) for i, share in zip(selected, shares)],
                    )
                )
            else:
                results.append((UNDETERMINED, 0.0, []))
        return dict(zip(("lang_pred", "score", "languages"), zip(*results)))

    identified_df = nest_columns(
        docs, found=map_text_batches(identify_batch, RESULT_SCHEMA, sanitized_text())
    ).select(ROW_COLUMN, "found.*")
    return unnest_columns(identified_df, "lang_pred", "score", "languages")
