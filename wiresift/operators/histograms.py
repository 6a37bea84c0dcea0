"""Equal-width histograms and kernel density estimates using map-side aggregation."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from wiresift.functions.expressions import (
    columns,
    finite_or_null,
    literal,
    aliased_columns,
    inline_structs,
    struct,
)

Bounds = Mapping[str, tuple[float | None, float | None]]

# Values are pre-binned at this resolution for density estimation. The radius and margin are in bandwidths.
DENSITY_BINS_PER_BANDWIDTH = 32
KERNEL_RADIUS = 8
DENSITY_MARGIN = 3


def value_bounds(df: DataFrame, exprs: Mapping[str, str]) -> Bounds:
    """Return the minimum and maximum finite value of each named expression."""
    min_max = {
        name: f"array(min({finite_or_null(sql)}), max({finite_or_null(sql)}))"
        for name, sql in exprs.items()
    }
    return {
        name: tuple(pair)
        for name, pair in df.agg(*aliased_columns(**min_max)).first().asDict().items()
    }


def bin_number(value: str, low: float | None, high: float | None, bins: int) -> str:
    """Build SQL for the bin index of a finite value. The maximum falls in the last bin."""
    if low == high:
        return f"if({finite_or_null(value)} IS NULL, NULL, 0)"
    bin_index = f"floor({bins} * ({finite_or_null(value)} - {literal(low)}) / {literal(high - low)})"
    return f"if({bin_index} >= {bins}, {bins - 1}, int({bin_index}))"


def _lookup_by_series(values_by_series: Mapping[str, float | int]) -> str:
    return f"{literal(dict(values_by_series))}[series]"


def _sum_over_grid(
    counts: DataFrame,
    series: list[str],
    point_col: str,
    num_points: int,
    value_col: str,
) -> DataFrame:
    """Sum ``value_col`` by series and grid point, zero-filling missing points for the given series."""
    grid = counts.sparkSession.range(num_points, numPartitions=1).selectExpr(
        f"explode(cast({literal(series)} AS array<string>)) AS series",
        f"int(id) AS {point_col}",
        f"0L AS {value_col}",
    )
    return (
        counts.unionByName(grid)
        .groupBy("series", point_col)
        .agg(*aliased_columns(**{value_col: f"sum({value_col})"}))
    )


def histograms(
    df: DataFrame, exprs: Mapping[str, str], bins: int, bounds: Bounds | None = None
) -> DataFrame:
    """Return ``bins`` rows per ``series`` with finite values, spanning its bounds and including empty bins."""
    bounds = bounds or value_bounds(df, exprs)
    bin_expr = inline_structs(
        struct(series=literal(name), bin_no=bin_number(sql, *bounds[name], bins))
        for name, sql in exprs.items()
    )
    binned = df.selectExpr(bin_expr, "1L AS flows").filter("bin_no IS NOT NULL")
    nonempty_series = [name for name in exprs if bounds[name][0] is not None]
    low = _lookup_by_series({name: low or 0.0 for name, (low, _) in bounds.items()})
    width = _lookup_by_series(
        {name: (high or 0.0) - (low or 0.0) for name, (low, high) in bounds.items()}
    )
    edges = aliased_columns(
        bin_low=f"{low} + bin_no * {width} / {bins}",
        bin_high=f"{low} + (bin_no + 1) * {width} / {bins}",
    )
    return _sum_over_grid(binned, nonempty_series, "bin_no", bins, "flows").select(
        "series", "bin_no", *edges, "flows"
    )


def densities(df: DataFrame, exprs: Mapping[str, str], num_points: int) -> DataFrame:
    """Estimate a Gaussian kernel density (Scott's rule) for each ``series`` with at least two distinct values.

    Values are pre-aggregated into bins much narrower than the kernel, which adds well under 1% error. The
    number of kernels to sum then depends on the spread of the values and only weakly on the row count.
    """
    long_df = df.selectExpr(
        inline_structs(
            struct(series=literal(name), value=finite_or_null(sql))
            for name, sql in exprs.items()
        )
    )
    long_df = long_df.filter("value IS NOT NULL")
    aggregations = aliased_columns(
        flows="count(*)",
        deviation="stddev_samp(value)",
        low="min(value)",
        high="max(value)",
    )
    series_stats = (
        long_df.groupBy("series").agg(*aggregations).filter("low < high").collect()
    )
    names = [stats.series for stats in series_stats]
    params = {
        param: dict.fromkeys(exprs, 1.0)
        for param in ("flows", "bandwidth", "start", "step")
    }
    for stats in series_stats:
        bandwidth = stats.deviation * stats.flows**-0.2
        params["flows"][stats.series] = float(stats.flows)
        params["bandwidth"][stats.series] = bandwidth
        params["start"][stats.series] = stats.low - DENSITY_MARGIN * bandwidth
        params["step"][stats.series] = (
            stats.high - stats.low + 2 * DENSITY_MARGIN * bandwidth
        ) / (num_points - 1)
    param_cols = columns(
        **{param: _lookup_by_series(by_series) for param, by_series in params.items()}
    )
    first_point = (
        f"greatest(floor((centre - {KERNEL_RADIUS} * bandwidth - start) / step), 0)"
    )
    last_point = f"least(ceil((centre + {KERNEL_RADIUS} * bandwidth - start) / step), {num_points - 1})"
    kernels = (
        long_df.filter(long_df.series.isin(names))
        .withColumns(param_cols)
        .groupBy(
            "series",
            *aliased_columns(
                pool=f"floor((value - start) / bandwidth * {DENSITY_BINS_PER_BANDWIDTH})"
            ),
        )
        .agg(*aliased_columns(weight="count(*)", centre="avg(value)"))
        .withColumns(param_cols)
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
        )
        .selectExpr(
            "series",
            "point_no",
            "weight * exp(-pow((start + point_no * step - centre) / bandwidth, 2) / 2) AS mass",
        )
    )
    output_cols = aliased_columns(
        flows="bigint(flows)",
        bandwidth="bandwidth",
        x="start + point_no * step",
        density=f"mass / (flows * bandwidth * {literal(math.sqrt(2 * math.pi))})",
    )
    kernel_sums = _sum_over_grid(kernels, names, "point_no", num_points, "mass")
    return kernel_sums.withColumns(param_cols).select(
        "series", "point_no", *output_cols
    )
