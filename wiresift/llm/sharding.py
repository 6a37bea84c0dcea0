"""Deterministically shuffle rows into equal-sized shards using only Spark expressions.

Rows are numbered once. A keyed Feistel network then maps row numbers to positions, and cycle walking keeps them
below the row count (Black and Rogaway, 2002). Shard and slot are derived from the position, so no sort on a random
key is needed, and the row number for any slot can be computed without reading the table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    lit,
    raise_error,
    reverse,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from wiresift.functions.expressions import columns
from wiresift.llm.frames import PARTITION_ID_EXPR, unnest_columns, nest_columns
from wiresift.operators.ordering import Order, number_rows
from wiresift.operators.sampling import SEED

FEISTEL_ROUNDS = 8
# The nested cycle walk takes up to CYCLE_WALK_STEPS ** 2 steps, each terminating it with probability at least 0.5.
CYCLE_WALK_STEPS = 16


def _feistel(value: Column, bits: int, seed: int, inverse: bool) -> Column:
    """Permute ``bits``-bit integers. Each round XORs the upper half with a hash of the lower half, then swaps them."""
    upper_bits = bits // 2
    lower_bits = bits - bits // 2

    def xor_with_hash(upper: Column, lower: Column, round_no: Column) -> Column:
        return upper.bitwiseXOR(
            xxhash64(lit(seed).cast("bigint"), round_no, lower)
        ).bitwiseAND(2**upper_bits - 1)

    def apply_round(state: Column, round_no: Column) -> Column:
        lower = state.bitwiseAND(2**lower_bits - 1)
        return shiftleft(lower, upper_bits) + xor_with_hash(
            shiftright(state, lower_bits), lower, round_no
        )

    def invert_round(state: Column, round_no: Column) -> Column:
        lower = shiftright(state, upper_bits)
        return shiftleft(xor_with_hash(state, lower, round_no), lower_bits) + lower

    rounds = lit(list(range(FEISTEL_ROUNDS)))
    return (
        aggregate(reverse(rounds), value, invert_round)
        if inverse
        else aggregate(rounds, value, apply_round)
    )


def _cycle_walk(value: Column, limit: int, step: Callable[[Column], Column]) -> Column:
    return aggregate(
        lit([0] * CYCLE_WALK_STEPS),
        value,
        lambda state, _: when(state < limit, state).otherwise(step(state)),
    )


def permute_index(
    index: Column, num_rows: int, seed: int = SEED, inverse: bool = False
) -> Column:
    """Map a row number in ``[0, num_rows)`` to its shuffled position or, with ``inverse``, a position to its row."""
    bits = max(2, (num_rows - 1).bit_length())

    def step(value: Column) -> Column:
        return _feistel(value, bits, seed, inverse)

    def check_in_range(value: Column) -> Column:
        return when(
            value >= num_rows,
            raise_error("A cycle walk did not end; use another seed."),
        ).otherwise(value)

    permuted = _cycle_walk(
        step(index.cast("bigint")),
        num_rows,
        lambda value: _cycle_walk(value, num_rows, step),
    )
    return transform(array(permuted), check_in_range)[0]


def assign_shards(
    docs: DataFrame, num_shards: int, order: Order | None = None, seed: int = SEED
) -> DataFrame:
    """Add ``row_no``, its shuffled ``position``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within it.

    Shard sizes differ by at most one row. Rows are numbered by ``order``, which defaults to ``doc_id`` (nulls first)
    and then a hash of the text, so the result is independent of input partitioning. Tied rows, such as duplicates,
    get consecutive numbers and therefore separate slots. Null, empty and long texts get no special handling.
    Existing columns with the output names are overwritten, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    keyed = nest_columns(
        docs,
        rank=struct(*(order or ["doc_id", xxhash64("text")])),
        salt=expr(PARTITION_ID_EXPR),
    )
    numbered = number_rows(keyed, ["rank", "salt"], "row_no", start=0)
    shuffled = numbered.withColumn(
        "position", permute_index(col("row_no"), numbered.count(), seed)
    )
    sharded = shuffled.withColumns(
        columns(
            shard=f"int(position % {num_shards})", slot=f"position div {num_shards}"
        )
    )
    return unnest_columns(sharded, "row_no", "position", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order.

    Rows are range-partitioned by shard and slot, so even a large shard is written in parallel.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
