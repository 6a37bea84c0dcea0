"""Equi-joins that handle key skew on the left side by broadcasting or salting."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wiresift.functions.expressions import literal, aliased_columns, quoted
from wiresift.storage import materialize_with_metrics

# Hot keys are detected from a sample. Missing one leaves skew but does not affect correctness.
HOT_KEY_SAMPLE_RATE = 0.01
HOT_KEY_MIN_COUNT = 10
MAX_HOT_KEYS = 1024
SALTS_PER_PARTITION = 8

FIXED_BYTES = "8L"


def _estimate_bytes(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _estimate_bytes("element", data_type.elementType)
        if element_bytes == FIXED_BYTES:
            return f"16L + {FIXED_BYTES} * coalesce(array_size({expr}), 0)"
        return f"coalesce(aggregate({expr}, 16L, (total, element) -> total + {element_bytes}), 8L)"
    return FIXED_BYTES


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


@dataclass(frozen=True)
class Lookup:
    """The materialized right side of a join and its estimated size."""

    frame: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        row_bytes = " + ".join(
            _estimate_bytes(quoted(field.name), field.dataType) for field in df.schema
        )
        materialized, metrics = materialize_with_metrics(
            df, size_bytes=f"coalesce(sum({row_bytes}), 0)"
        )
        return cls(materialized, metrics["size_bytes"])

    def select(self, *cols: str | Column) -> "Lookup":
        """Select or rename lookup columns, keeping the original size estimate."""
        return Lookup(self.frame.select(*cols), self.size_bytes)

    def attach_to(
        self, df: DataFrame, keys: Sequence[str], salt_by: str, how: str = "left"
    ) -> DataFrame:
        """Use a broadcast join if the lookup fits the session's broadcast threshold, otherwise a salted join."""
        if self.size_bytes <= _broadcast_limit(df.sparkSession):
            return df.join(broadcast(self.frame), list(keys), how)
        return salted_join(df, self.frame, keys, salt_by, how)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup``. Join key types must match, and ``salt_by`` should vary within each key."""
    return Lookup.of(lookup).attach_to(df, keys, salt_by, how)


def _salts_per_hot_key(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the number of salt buckets for each hot key, proportional to its share of the rows."""
    sample = df.select(*aliased_columns(key_hash=key_hash)).sample(
        HOT_KEY_SAMPLE_RATE, seed=0
    )
    frequent_keys = (
        sample.rollup("key_hash").count().filter(f"count >= {HOT_KEY_MIN_COUNT}")
    )
    key_counts = dict(frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    total = key_counts.pop(None, 0)
    max_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        key: math.ceil(max_salts * count / total)
        for key, count in key_counts.items()
        if max_salts * count > total
    }


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys on the left and replicating matching right rows per salt."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    salt_counts = _salts_per_hot_key(left, key_hash)
    if not salt_counts:
        return left.join(right.hint("merge"), list(keys), how)
    num_salts = f"if({key_hash} IN ({', '.join(map(str, salt_counts))}), {literal(salt_counts)}[{key_hash}], 1)"
    salted_left = left.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {num_salts})) AS _salt"
    )
    replicated_right = right.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
