"""Hash-based samples and splits that depend only on row keys and a seed, so retries and reruns are deterministic."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wiresift.functions.expressions import columns, literal
from wiresift.operators.ordering import number_rows
from wiresift.operators.quantiles import compute_order_statistics

SEED = 42
HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 3


def uniform_by_key(key: str, seed: int | str, salt: str) -> str:
    """Build an expression for a uniform value in [0, 1) per key. Different salts give independent values."""
    return f"(shiftrightunsigned(xxhash64({literal(salt)}, {seed}, {key}), 11) / {float(2**53)}D)"


def in_sample(key: str, rate: float, seed: int = SEED) -> str:
    """Build a predicate that selects a fraction ``rate`` of keys, consistently across tables."""
    if not 0 < rate <= 1:
        raise ValueError(f"A sample rate lies above 0 and at most at 1, not at {rate}.")
    return f"{uniform_by_key(key, seed, 'share')} < {literal(float(rate))}"


def sample_by_key(
    df: DataFrame, key: str, rate: float | None, seed: int = SEED
) -> DataFrame:
    """Sample rows by key with probability ``rate``, or return all rows if ``rate`` is None."""
    return df if rate is None else df.filter(in_sample(key, rate, seed))


def oversampling_rate(sample_size: int, total: int) -> float:
    """Return a sampling rate that yields at least ``sample_size`` rows, with a margin of eight standard deviations."""
    return min(1.0, (sample_size + 8 * math.sqrt(sample_size) + 64) / max(total, 1))


def sample_rows(
    df: DataFrame, key: str, size: int, total: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``min(size, total)`` of ``total`` rows, prefiltering so that only slightly more are shuffled."""
    random_expr = uniform_by_key(key, seed, "rows")
    return (
        df.filter(f"{random_expr} < {literal(oversampling_rate(size, total))}")
        .orderBy(expr(random_expr), key)
        .limit(size)
    )


def first_rows(df: DataFrame, key: str, n: int, output_col: str) -> DataFrame:
    """Select and number the first ``n`` rows by a unique numeric key, filtering first to avoid a full sort."""
    key_stats = compute_order_statistics(
        df, {key: key}, lambda stats: [n] if stats.count > n else []
    )[key]
    if key_stats.at:
        df = df.filter(f"double({key}) <= {literal(key_stats.at[n])}")
    return number_rows(df, [key], output_col).filter(f"{output_col} <= {n}")


def stratified_split(
    df: DataFrame,
    key: str,
    stratum: str,
    share: float = HOLDOUT_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Flag a random fraction ``share`` of each stratum as ``held_out`` and assign a ``fold`` to the other rows.

    Rows are randomly ordered within each stratum, numbered globally and assigned by systematic sampling. Any
    contiguous range has the right proportions to within one row, so no per-stratum counts or partitions are needed.
    """
    randomized = df.withColumns(
        columns(_ticket=uniform_by_key(key, seed, f"split by {stratum}"))
    )
    numbered = number_rows(randomized, [stratum, "_ticket", key], "_turn", start=0)
    numerator, denominator = (
        Fraction(share).limit_denominator(10_000).as_integer_ratio()
    )
    prior_holdout_count = f"(_turn * {numerator} div {denominator})"
    is_held_out = f"(_turn + 1) * {numerator} div {denominator} > {prior_holdout_count}"
    fold = f"if({is_held_out}, NULL, int(pmod(_turn - {prior_holdout_count}, {num_folds})))"
    return numbered.withColumns(columns(held_out=is_held_out, fold=fold)).drop(
        "_ticket", "_turn"
    )
