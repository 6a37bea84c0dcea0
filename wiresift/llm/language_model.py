"""Score texts with a neural language model that is trained on the corpus itself.

Every word in the training texts is counted and has a probability. The most frequent words get their own symbol in
a log-bilinear network. Other words are hashed by suffix into classes, one symbol per class, and get an add-one
smoothed probability within their class. Words seen at most once share a class with a single entry for all
out-of-vocabulary words. For any context, the probabilities therefore sum to one over the full vocabulary, which
remains a distributed DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit, struct
from pyspark.sql.types import StructType

from wiresift.functions.expressions import aliased_columns
from wiresift.llm.chunk_table import ChunkTable
from wiresift.llm.frames import (
    ROW_COLUMN,
    unnest_columns_without_text,
    nest_columns_without_text,
)
from wiresift.llm.log_bilinear import END_SYMBOL, LogBilinear
from wiresift.llm.texts import (
    SLICE_BYTES,
    byte_lengths,
    to_binary_array,
    sizes_to_offsets,
    raw_bytes,
    split_words,
    slice_by_size,
)
from wiresift.operators.partials import summarize_partitions
from wiresift.operators.sampling import SEED
from wiresift.session import create_small_dataframe
from wiresift.storage import materialize, read_arrays, write_arrays

RARE_SYMBOL = 0
FIRST_CLASS_SYMBOL = END_SYMBOL + 1
FIRST_WORD_SYMBOL = 512
NUM_SYMBOLS = 2048
# One round per rate: tasks train independently, then average their weights. Together the rounds make one epoch.
LEARNING_RATES = (0.02, 0.01, 0.005, 0.002)
# A word's value is only eight bytes, so a bucket of the word table can be large.
BUCKET_ENTRIES = 2_000_000
ENCODED_FIELDS = (
    "n_tokens bigint, n_known bigint, base_score double, score double, symbols binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and symbol assignments for the training corpus.

    ``words`` has the ``chunk``, count ``n`` and ``symbol`` of each training word. ``masses`` holds each symbol's sum
    of add-one smoothed counts. ``texts`` is the number of end tokens, and ``tokens`` counts words and end tokens.
    """

    words: DataFrame
    masses: np.ndarray
    texts: int
    tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the log-bilinear network trained on its symbols."""

    vocabulary: Vocabulary
    network: LogBilinear

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.vocabulary.words.write.parquet(f"{path}/words")
        totals = np.array([self.vocabulary.texts, self.vocabulary.tokens])
        write_arrays(
            spark,
            f"{path}/network.npz",
            masses=self.vocabulary.masses,
            totals=totals,
            **vars(self.network),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = read_arrays(spark, f"{path}/network.npz")
        vocabulary = Vocabulary(
            spark.read.parquet(f"{path}/words"),
            arrays["masses"],
            *arrays["totals"].tolist(),
        )
        return cls(vocabulary, LogBilinear(arrays["unigram"], arrays["weights"]))


def _tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, text_indices = split_words(pc.ascii_lower(texts))
    return words, np.bincount(text_indices, minlength=len(texts))


def _build_vocabulary(table: ChunkTable, texts: int) -> Vocabulary:
    counts_df = materialize(table.counts())
    top_words = (
        counts_df.filter("n > 1")
        .orderBy(desc("n"), "chunk")
        .take(NUM_SYMBOLS - FIRST_WORD_SYMBOL)
    )
    word_symbols = (
        (bytes(row.chunk), symbol)
        for symbol, row in enumerate(top_words, FIRST_WORD_SYMBOL)
    )
    word_symbols_df = create_small_dataframe(
        counts_df.sparkSession, word_symbols, "chunk binary, own int"
    )
    suffix_class_expr = f"{FIRST_CLASS_SYMBOL} + pmod(xxhash64(right(string(chunk), 3)), {FIRST_WORD_SYMBOL - FIRST_CLASS_SYMBOL})"
    words_df = counts_df.join(broadcast(word_symbols_df), "chunk", "left").selectExpr(
        "chunk",
        "n",
        f"coalesce(own, if(n > 1, {suffix_class_expr}, {RARE_SYMBOL})) AS symbol",
    )
    symbol_totals = (
        words_df.groupBy("symbol")
        .agg(*aliased_columns(tokens="sum(n)", mass="sum(n + 1)"))
        .toArrow()
    )
    masses = np.zeros(NUM_SYMBOLS, np.int64)
    masses[symbol_totals["symbol"].to_numpy()] = symbol_totals["mass"].to_numpy()
    masses[RARE_SYMBOL] += 1
    masses[END_SYMBOL] = texts + 1
    return Vocabulary(
        words_df, masses, texts, int(symbol_totals["tokens"].to_numpy().sum()) + texts
    )


def _encode(table: ChunkTable, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as symbols, with its token counts, unigram score and the within-class term of ``score``."""
    masses = vocabulary.masses
    end_entry = vocabulary.texts * NUM_SYMBOLS + END_SYMBOL
    # Add-one denominator: all tokens, plus one per distinct token, plus one for the unknown token.
    # With no training texts, the end token is unknown too.
    smoothed_total = masses.sum() - (vocabulary.texts == 0)

    def encode_unknown(chunks: pa.Array) -> pa.Array:
        return to_binary_array(
            np.full(len(chunks), RARE_SYMBOL, ">i8"), np.arange(len(chunks) + 1)
        )

    def aggregate_by_text(values: pa.Array, lengths: np.ndarray) -> dict:
        entries = np.insert(
            raw_bytes(values)[0].view(">i8").astype(np.int64),
            np.cumsum(lengths),
            end_entry,
        )
        counts, symbols = np.divmod(entries, NUM_SYMBOLS)
        offsets = sizes_to_offsets(lengths + 1)
        log_counts = np.add.reduceat(np.log10(counts + 1), offsets[:-1])
        return {
            "n_tokens": lengths + 1,
            "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            "base_score": log_counts - (lengths + 1) * math.log10(smoothed_total),
            "score": log_counts
            - np.add.reduceat(np.log10(masses[symbols]), offsets[:-1]),
            "symbols": to_binary_array(symbols.astype(np.uint16), offsets),
        }

    known_words_df = vocabulary.words.selectExpr(
        "chunk", f"unhex(lpad(hex(n * {NUM_SYMBOLS} + symbol), 16, '0')) AS value"
    )
    return table.join_back(
        encode_unknown, aggregate_by_text, ENCODED_FIELDS, known_words_df
    )


def _read_symbol_stream(batch: pa.RecordBatch) -> np.ndarray:
    return raw_bytes(batch["symbols"])[0].view(np.uint16)


def _train_round(
    symbols_df: DataFrame, network: LogBilinear, round_index: int, seed: int
) -> LogBilinear:
    """Train on this round's subset of each partition, then average the parameters weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rng = np.random.default_rng(
            [seed, round_index, TaskContext.get().partitionId()]
        )
        examples = (
            (stream, np.arange(round_index, len(stream), len(LEARNING_RATES)))
            for stream in map(_read_symbol_stream, batches)
        )
        local_network, num_tokens = network.trained(
            examples, LEARNING_RATES[round_index], rng
        )
        if num_tokens:
            yield num_tokens, num_tokens * local_network.weights.astype(np.float64)

    if (totals := summarize_partitions(symbols_df, train_partition)) is None:
        return network
    num_tokens, weighted_sum = totals
    return LogBilinear(network.unigram, (weighted_sum / num_tokens).astype(np.float32))


def _score_encoded(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    network = model.network
    normalisers_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        network.log_normalisers()
    )

    def add_network_score(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(byte_lengths(batch["symbols"]), SLICE_BYTES)
        )
        sub_batches, sub_batches_copy = tee(sub_batches)
        for sub_batch, log_probs in zip(
            sub_batches,
            network.log_probabilities(
                map(_read_symbol_stream, sub_batches_copy), normalisers_broadcast.value
            ),
        ):
            text_scores = np.add.reduceat(
                log_probs, sizes_to_offsets(sub_batch["n_tokens"].to_numpy())[:-1]
            ) / math.log(10)
            yield sub_batch.drop_columns(["score", "symbols"]).append_column(
                "score", pc.add(sub_batch["score"], text_scores)
            )

    scored_df = encoded_df.mapInArrow(
        add_network_score, StructType(encoded_df.schema.fields[:-1])
    )
    scored_df = scored_df.withColumn(
        "train_tokens", lit(model.vocabulary.tokens).cast("bigint")
    )
    return unnest_columns_without_text(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def train_and_score(
    docs: DataFrame, learn_from: Column, seed: int = SEED
) -> tuple[LanguageModel, DataFrame]:
    """Train on every token of the rows where ``learn_from`` is true, and score all rows as ``score_texts`` does.

    Texts are read and tokenized once for both steps. Rows are not deduplicated. Counts are exact; network weights
    are reproducible for the same seed and partitioning. With no training rows, every word is out of vocabulary.
    """
    is_training = learn_from.eqNullSafe(True)
    texts_df = nest_columns_without_text(docs, counted=is_training).withColumn(
        ROW_COLUMN, struct(ROW_COLUMN, "counted")
    )
    table = ChunkTable.of(texts_df, _tokenize_lowercase, bucket_entries=BUCKET_ENTRIES)
    vocabulary = _build_vocabulary(table, docs.filter(is_training).count())
    encoded_df = materialize(_encode(table, vocabulary))

    network = LogBilinear.untrained(vocabulary.masses / vocabulary.masses.sum(), seed)
    for round_index in range(len(LEARNING_RATES)):
        network = _train_round(
            encoded_df.filter(f"{ROW_COLUMN}.counted").select("symbols"),
            network,
            round_index,
            seed,
        )
    model = LanguageModel(vocabulary, network)
    return model, _score_encoded(
        encoded_df.withColumn(ROW_COLUMN, col(f"{ROW_COLUMN}.{ROW_COLUMN}")), model
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the ASCII-lowercased words of the full text plus an end token; a null or empty text has only the end
    token. ``score`` is the tokens' log10 probability under the model, and ``base_score`` is the same under an
    add-one smoothed unigram model. Every row is scored regardless of its other columns, and identical texts get
    the same scores. Existing output columns are overwritten; empty input returns no rows.
    """
    table = ChunkTable.of(
        nest_columns_without_text(docs, counted=lit(False)),
        _tokenize_lowercase,
        bucket_entries=BUCKET_ENTRIES,
    )
    return _score_encoded(_encode(table, model.vocabulary), model)
