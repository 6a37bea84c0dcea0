"""Standard, robust and min-max scaling with exact statistics.

Spark ML's scalers use the sample standard deviation and approximate quantiles, and map a constant feature to 0.5;
these use the population standard deviation and exact quantiles, and divide by 1 where the spread is 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import (
    array,
    finite_or_default,
    literal,
    aliased_columns,
    quoted,
    unpivot_expressions,
)
from wiresift.operators.quantiles import OrderStatistics, compute_quantiles
from wiresift.session import run_concurrently, create_small_dataframe
from wiresift.storage import read_json, write_json

SCALERS = ("standard", "robust", "minmax")
QUARTILES = (0.25, 0.5, 0.75)


class Scale(NamedTuple):
    """Scaling parameters, applied as ``(value - centre) / spread``."""

    centre: float
    spread: float

    def of(self, value: float) -> float:
        return (value - self.centre) / (self.spread or 1.0)

    def sql(self, expr: str) -> str:
        return f"({expr} - {literal(self.centre)}) / {literal(self.spread or 1.0)}"


class Moments(NamedTuple):
    mean: float = 0.0
    std: float = 0.0
    low: float = 0.0
    high: float = 0.0


class ScalerTrial(NamedTuple):
    """A scaler fitted to all features, with the range and score of the scaled matrix."""

    scaler: str
    min_value: float
    max_value: float
    score: float
    scales: dict[str, Scale]


def compute_moments(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, Moments]:
    """Compute the mean, population standard deviation, min and max of finite-valued expressions in one scan."""
    names = list(exprs)
    aggregates = aliased_columns(
        mean="if(min(value) = max(value), min(value), avg(value))",
        std="if(min(value) = max(value), 0D, stddev_pop(value))",
        low="min(value)",
        high="max(value)",
    )
    long_df = unpivot_expressions(df, exprs.values())
    moments = {
        names[slot]: Moments(*stats)
        for slot, *stats in long_df.groupBy("slot").agg(*aggregates).collect()
    }
    return {name: moments.get(name, Moments()) for name in names}


def robust_scale(order_stats: OrderStatistics, filled: bool = False) -> Scale:
    """Return a scale that subtracts the median and divides by the interquartile range."""
    q1, median, q3 = (
        order_stats.quantile(probability, filled) for probability in QUARTILES
    )
    return Scale(median, q3 - q1)


def evaluate_scalers(df: DataFrame, exprs: Mapping[str, str]) -> list[ScalerTrial]:
    """Fit all three scalers and score the range of each scaled matrix; a lower score means a tighter range.

    Min-max is scored by its deviation from [0, 1] and the others by their distance from 0, so on finite data
    min-max always has the lowest score.
    """
    if not exprs:
        return []
    moments, order_stats = run_concurrently(
        df.sparkSession,
        lambda: compute_moments(df, exprs),
        lambda: compute_quantiles(df, dict(exprs), QUARTILES),
    )
    scales_by_scaler = {
        "standard": {
            name: Scale(stats.mean, stats.std) for name, stats in moments.items()
        },
        "robust": {name: robust_scale(stats) for name, stats in order_stats.items()},
        "minmax": {
            name: Scale(stats.low, stats.high - stats.low)
            for name, stats in moments.items()
        },
    }
    trials = []
    for scaler, scales in scales_by_scaler.items():
        low = min(scales[name].of(stats.low) for name, stats in moments.items())
        high = max(scales[name].of(stats.high) for name, stats in moments.items())
        target = 1 if scaler == "minmax" else 0
        trials.append(
            ScalerTrial(
                scaler,
                round(low, 9),
                round(high, 9),
                round(abs(high - target) + abs(low), 9),
                scales,
            )
        )
    return trials


def best_scaler(trials: Sequence[ScalerTrial]) -> ScalerTrial:
    return min(trials, key=lambda trial: trial.score)


@dataclass(frozen=True)
class StandardFeature:
    """A column's missing-value count, fill value and summary statistics after imputation."""

    name: str
    filled: int
    fill_value: float
    mean: float
    std: float
    low: float
    high: float

    @property
    def scale(self) -> Scale:
        return Scale(self.mean, self.std)


@dataclass(frozen=True)
class Standardizer:
    """Imputes null and non-finite values, then scales each column to zero mean and unit variance."""

    features: list[StandardFeature]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], fill_with_median: bool = True
    ) -> "Standardizer":
        order_stats = compute_quantiles(
            df, {name: quoted(name) for name in columns if fill_with_median}, [0.5]
        )
        column_stats = {
            name: order_stats.get(name, OrderStatistics()) for name in columns
        }
        fill_values = {
            name: stats.quantile(0.5) or 0.0 for name, stats in column_stats.items()
        }
        moments = compute_moments(
            df,
            {
                name: finite_or_default(quoted(name), fill)
                for name, fill in fill_values.items()
            },
        )
        return cls(
            [
                StandardFeature(
                    name, column_stats[name].missing, fill_values[name], *moments[name]
                )
                for name in columns
            ]
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def scaled(self, fill_with_zero: bool = False) -> dict[str, str]:
        """Return SQL expressions for the scaled columns, imputing the fitted fill value, or 0 if ``fill_with_zero``."""
        return {
            feature.name: feature.scale.sql(
                finite_or_default(
                    quoted(feature.name), 0.0 if fill_with_zero else feature.fill_value
                )
            )
            for feature in self.features
        }

    def vector(self, fill_with_zero: bool = False) -> str:
        return array(self.scaled(fill_with_zero).values())

    def describe(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                f.name,
                f.filled,
                f.fill_value,
                f.mean,
                f.std,
                f.scale.of(f.low),
                f.scale.of(f.high),
            )
            for f in self.features
        ]
        schema = """feature string, filled bigint, fill_value double, mean double, std double,
            scaled_min double, scaled_max double"""
        return create_small_dataframe(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, [asdict(feature) for feature in self.features])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Standardizer":
        return cls([StandardFeature(**feature) for feature in read_json(spark, path)])
