"""Compute exact quantiles of many columns at once, without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value in one task. Here each scan only builds a histogram with
map-side aggregation. The first scan uses logarithmic buckets; later scans split only the buckets that contain
a requested rank, until each has a single distinct value. Most tables need two scans. Each scan narrows the
value range by a factor of thousands, so a few scans are enough regardless of the row count.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wiresift.functions.expressions import (
    columns,
    finite_or_null,
    literal,
    aliased_columns,
    unpivot_expressions,
)

BUCKETS_PER_OCTAVE = 8

# Monotonic in the value; the offset keeps the logarithm of even the smallest double positive.
LOG_BUCKET = f"if(value = 0, 0D, signum(value) * floor((log2(abs(value)) + 1100) * {BUCKETS_PER_OCTAVE}))"

# Limits on the buckets collected by one refinement scan, in total and per range.
BUCKETS_PER_SCAN = 500_000
BUCKETS_PER_RANGE = 32_768


@dataclass
class OrderStatistics:
    """Statistics of a column's finite values. ``at`` maps zero-based ranks to their values."""

    count: int = 0
    missing: int = 0
    low: float | None = None
    high: float | None = None
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, share: float, filled: bool = False) -> float | None:
        """Return the linearly interpolated quantile. With ``filled``, impute missing values with the median."""
        if not self.count:
            return None
        lower, upper = (
            self.quantile(0.5) if rank is None else self.at[rank]
            for rank in self.ranks(share, filled)
        )
        return lower + (upper - lower) * (self._position(share, filled) % 1)

    def ranks(self, share: float, filled: bool = False) -> list[int | None]:
        """Return the two ranks that bracket a quantile. None denotes an imputed median."""
        position = self._position(share, filled)
        median_rank = self.count // 2
        num_imputed = self.missing if filled else 0
        return [
            (
                rank
                if rank < median_rank
                else None if rank < median_rank + num_imputed else rank - num_imputed
            )
            for rank in (math.floor(position), math.ceil(position))
        ]

    def _position(self, share: float, filled: bool) -> float:
        return share * (self.count + (self.missing if filled else 0) - 1)


class _Range(NamedTuple):
    """A range of ``count`` column values from ``low`` to ``high``, beginning at rank ``start``."""

    column: str
    low: float
    high: float
    start: int
    count: int


class _Buckets(NamedTuple):
    """The non-empty buckets of one range in ascending order, and the number of rows without a finite value."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray
    missing: int

    def holding(self, rank: int, column: str, start: int = 0) -> _Range:
        end_ranks = start + self.count.cumsum()
        index = np.searchsorted(end_ranks, rank, side="right")
        count = int(self.count[index])
        return _Range(
            column,
            float(self.low[index]),
            float(self.high[index]),
            int(end_ranks[index]) - count,
            count,
        )


def _unpivot_values(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    return unpivot_expressions(df, expressions).withColumns(
        columns(value=finite_or_null("value"))
    )


def _count_buckets(long_df: DataFrame, bucket: str, num_slots: int) -> list[_Buckets]:
    aggs = aliased_columns(low="min(value)", high="max(value)", count="count(*)")
    bucket_stats = (
        long_df.groupBy("slot", *aliased_columns(bucket=bucket))
        .agg(*aggs)
        .toArrow()
        .sort_by("low")
    )
    slot, low, high, count = (
        bucket_stats[name].to_numpy() for name in ("slot", "low", "high", "count")
    )
    histograms = []
    for slot_index in range(num_slots):
        is_finite = (slot == slot_index) & np.isfinite(low)
        is_missing = (slot == slot_index) & np.isnan(low)
        histograms.append(
            _Buckets(
                low[is_finite],
                high[is_finite],
                count[is_finite],
                int(count[is_missing].sum()),
            )
        )
    return histograms


def _split(
    df: DataFrame, values: dict[str, str], ranges: Sequence[_Range]
) -> dict[_Range, _Buckets]:
    """Split each range into equal-width buckets, or one bucket per value if it has no more values than buckets."""
    num_buckets = max(2, min(BUCKETS_PER_RANGE, BUCKETS_PER_SCAN // len(ranges)))
    low = f"{literal(r.low for r in ranges)}[slot]"
    high = f"{literal(r.high for r in ranges)}[slot]"
    width = f"{literal((r.high - r.low) / num_buckets if r.count > num_buckets else 0.0 for r in ranges)}[slot]"
    in_range_df = _unpivot_values(df, (values[r.column] for r in ranges)).filter(
        f"value >= {low} AND value <= {high}"
    )
    bucket = f"if({width} = 0, value, floor((value - {low}) / {width}))"
    return dict(zip(ranges, _count_buckets(in_range_df, bucket, len(ranges))))


def compute_order_statistics(
    df: DataFrame,
    values: dict[str, str],
    wanted: Callable[[OrderStatistics], Iterable[int | None]],
) -> dict[str, OrderStatistics]:
    """Compute each named expression's count, minimum, maximum and values at the ranks returned by ``wanted``."""
    if not values:
        return {}
    stats_by_name, searches = {}, []
    for name, buckets in zip(
        values,
        _count_buckets(_unpivot_values(df, values.values()), LOG_BUCKET, len(values)),
    ):
        stats = stats_by_name[name] = OrderStatistics(
            int(buckets.count.sum()), buckets.missing
        )
        if stats.count:
            stats.low, stats.high = float(buckets.low[0]), float(buckets.high[-1])
            searches += [
                (rank, buckets.holding(rank, name))
                for rank in set(wanted(stats)) - {None}
            ]
    while unresolved := sorted(
        {interval for _, interval in searches if interval.low < interval.high}
    ):
        refined = _split(df, values, unresolved)
        searches = [
            (
                rank,
                (
                    refined[interval].holding(rank, interval.column, interval.start)
                    if interval in refined
                    else interval
                ),
            )
            for rank, interval in searches
        ]
    for rank, interval in searches:
        stats_by_name[interval.column].at[rank] = interval.low
    return stats_by_name


def compute_quantiles(
    df: DataFrame,
    values: dict[str, str],
    probabilities: Sequence[float],
    filled: bool = False,
) -> dict[str, OrderStatistics]:
    """Compute the statistics ``OrderStatistics.quantile`` needs for each named expression at the given probabilities."""

    def required_ranks(stats: OrderStatistics) -> list[int | None]:
        median_ranks = stats.ranks(0.5) if filled else []
        return median_ranks + [
            rank
            for probability in probabilities
            for rank in stats.ranks(probability, filled)
        ]

    return compute_order_statistics(df, values, required_ranks)


def quantile(df: DataFrame, value: str, share: float) -> float | None:
    """Return one exact, linearly interpolated quantile of an expression's finite values."""
    return compute_quantiles(df, {"value": value}, [share])["value"].quantile(share)
