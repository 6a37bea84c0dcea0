"""Key alignment and feature validation for the tables of a detection run."""

from functools import reduce

from pyspark.sql import DataFrame

from wiresift.functions.expressions import is_finite, aliased_columns


def key_presence(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per distinct key with an ``in_<name>`` flag per table, using one shuffle for all tables."""
    tagged_keys = [
        table.selectExpr(key, f"{1 << bit} AS mark")
        for bit, table in enumerate(tables.values())
    ]
    flags = {
        f"in_{name}": f"bit_or(mark) & {1 << bit} != 0"
        for bit, name in enumerate(tables)
    }
    return (
        reduce(DataFrame.union, tagged_keys).groupBy(key).agg(*aliased_columns(**flags))
    )


def filter_valid_vectors(features: DataFrame, num_features: int) -> DataFrame:
    """Keep rows whose ``features`` array consists of exactly ``num_features`` finite values."""
    extremes_finite = (
        f"{is_finite('array_min(features)')} AND {is_finite('array_max(features)')}"
    )
    # For an absent value, array_contains returns null if any element is null, which filters out those rows.
    return features.filter(
        f"size(features) = {num_features} AND {extremes_finite} AND NOT array_contains(features, double('inf'))"
    )
