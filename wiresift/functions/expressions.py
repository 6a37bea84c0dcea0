"""Helpers for building column expressions as Spark SQL strings.

SQL strings keep wide projections readable and need one JVM call per column instead of one per operator.
"""

import math
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline({array(structs)})"


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines projected expressions into every filter during predicate pushdown. Wrapping them in a
    single-row generator prevents that.
    """
    return df.selectExpr("*", inline_structs([struct(**expressions)]))


def unpivot_expressions(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Return one row per input row and expression, with its index as ``slot`` and its result as double ``value``."""
    # Build the wide array in a separate projection so the generated loop stays small enough for the JVM to compile.
    values_df = df.selectExpr(
        f"{array(f'double({sql})' for sql in expressions)} AS values"
    )
    return values_df.selectExpr("posexplode_outer(values) AS (slot, value)")


def literal(value: Any) -> str:
    """Render a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = re.fullmatch(r"[\w .:/|-]*", value, re.ASCII)
        return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, dict):
        return f"map({', '.join(f'{literal(key)}, {literal(entry)}' for key, entry in value.items())})"
    if isinstance(value, Iterable):
        return array(map(literal, value))
    return str(value)


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinities with null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def finite_or_default(value: str, default: float = 0.0) -> str:
    """Cast to double, replacing null, NaN and infinities with ``default``."""
    return f"if({is_finite(value)}, double({value}), {literal(default)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def floor_to_multiple(value: str, step: int) -> str:
    """Round an integer down to the nearest multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int({floor_to_multiple(f'unix_seconds({timestamp})', 86400)} div 86400))"
