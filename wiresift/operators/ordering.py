"""Distributed row numbering, running totals and top-N queries that avoid moving a table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wiresift.functions.expressions import literal, aliased_columns
from wiresift.operators.joins import join_lookup
from wiresift.storage import materialize

Order = Sequence[str | Column]

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
ROW_BITS = 33


def _range_offsets(
    df: DataFrame, partition_expr: str, value_exprs: dict[str, str]
) -> dict[str, list[int]]:
    """Return each expression's sum before every partition, then its grand total. Collects one row per partition."""
    sums = aliased_columns(
        **{name: f"sum({expr})" for name, expr in value_exprs.items()}
    )
    totals = {
        row[0]: row.asDict()
        for row in df.groupBy(F.expr(partition_expr)).agg(*sums).collect()
    }
    partition_ids = range(max(totals, default=0) + 1)
    return {
        name: [0, *accumulate(totals.get(i, {}).get(name) or 0 for i in partition_ids)]
        for name in value_exprs
    }


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    start: int = 1,
    per: Sequence[str] = (),
) -> DataFrame:
    """Number rows consecutively, globally or per group. ``order`` must have no ties; groups may span partitions."""
    sorted_df = df.repartitionByRange(*per, *order).sortWithinPartitions(*per, *order)
    partitioned = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({output_col}, {ROW_BITS}))"
    offsets = _range_offsets(partitioned, partition_expr, {"rows": "1"})["rows"]
    numbered = partitioned.withColumn(
        output_col,
        F.expr(
            f"({output_col} & {2**ROW_BITS - 1}) + {literal(offsets)}[{partition_expr}] + {start}"
        ),
    )
    if not per:
        return numbered
    grouped = join_lookup(
        numbered,
        numbered.groupBy(*per).agg(*aliased_columns(_first=f"min({output_col})")),
        per,
        output_col,
        "inner",
    )
    return grouped.withColumn(
        output_col, F.expr(f"{output_col} - _first + {start}")
    ).select(*numbered.columns)


def running_totals(
    df: DataFrame, order: Order, **value_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add inclusive running totals of integer expressions and also return grand totals. ``order`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets = _range_offsets(partitioned, "_range", value_exprs)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.expr(f"sum({expr})").over(window)
        + F.expr(f"{literal(offsets[name])}[_range]")
        for name, expr in value_exprs.items()
    }
    return partitioned.withColumns(totals).drop("_range"), {
        name: offsets[name][-1] for name in value_exprs
    }


def top_n_rows(
    df: DataFrame, order: Order, n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, globally or per group, ranked in ``place``. Each task emits only its local top ``n``."""
    candidates = df if per else df.orderBy(*order).limit(n)
    window = Window.partitionBy(*(per or [lit(0)])).orderBy(*order)
    return candidates.withColumn("place", row_number().over(window)).filter(
        f"place <= {n}"
    )
