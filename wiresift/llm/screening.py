"""Join sparse results onto documents, using a Bloom filter to avoid shuffling every text."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wiresift.functions.expressions import columns, aliased_columns
from wiresift.storage import materialize_with_metrics

# The Bloom filter is stored as 64-bit words. These settings give a false positive rate of about 1%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 4
# The filter is broadcast, so cap its size at 64 MB.
MAX_FILTER_WORDS = 1 << 22


def left_join_with_bloom_filter(rows: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join on ``key``, shuffling only the rows that pass a Bloom filter built from the keys of ``right_df``.

    Falls back to a regular left join, with the same result, if ``right_df`` is too large for the filter.
    """
    right_df, metrics = materialize_with_metrics(right_df, keys="count(*)")
    num_words = max(1, math.ceil(metrics["keys"] / KEYS_PER_WORD))
    if num_words > MAX_FILTER_WORDS:
        return rows.join(right_df, "key", "left")
    word_index = f"pmod(xxhash64(key), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, hash({hash_index}, key))" for hash_index in range(BITS_PER_KEY)
    )
    bloom = right_df.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    with_bloom = rows.withColumns(columns(_word=word_index)).join(
        broadcast(bloom), "_word", "left"
    )
    might_match = f"({bitmask}) & ~coalesce(_bits, 0) = 0"
    joined = with_bloom.filter(might_match).join(right_df.hint("merge"), "key", "left")
    return joined.unionByName(
        with_bloom.filter(f"NOT {might_match}"), allowMissingColumns=True
    ).drop("_word", "_bits")
