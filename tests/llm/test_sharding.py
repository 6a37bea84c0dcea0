import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from wiresift.llm.queries import shard_slots
from wiresift.llm.sharding import assign_shards, permute_index, write_shards


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) == set(range(min(num_shards, len(rows))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp([len(slots) for slots in slots_by_shard.values()]) <= 1


@pytest.mark.parametrize("count", [1, 2, 3, 5, 256, 257, 4097])
def test_positions_form_invertible_permutation(spark, count):
    permuted_df = spark.range(count).withColumn(
        "position", permute_index(col("id"), count)
    )
    rows = permuted_df.withColumn(
        "back", permute_index(col("position"), count, inverse=True)
    ).collect()
    assert (
        sorted(row.position for row in rows)
        == [row.back for row in rows]
        == list(range(count))
    )


def test_permutation_stays_in_range_for_large_row_counts(spark):
    count = 2**40 + 1
    permuted_df = spark.range(count - 500, count).withColumn(
        "position", permute_index(col("id"), count)
    )
    rows = permuted_df.withColumn(
        "back", permute_index(col("position"), count, inverse=True)
    ).collect()
    assert all(0 <= row.position < count and row.back == row.id for row in rows)


def test_different_seeds_produce_uncorrelated_permutations(spark):
    positions = (
        spark.range(5000)
        .select("id", *(permute_index(col("id"), 5000, seed) for seed in (1, 2)))
        .collect()
    )
    assert np.abs(np.corrcoef(np.array(positions).T) - np.eye(3)).max() < 0.05


def test_sharding_handles_edge_cases_regardless_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_shards(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS, num_partitions)
            ),
            4,
        )
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert_balanced_and_contiguous(single_partition_df.collect(), 4)
    assert_same_rows(
        single_partition_df.drop("row_no", "position", "shard", "slot"),
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)),
    )
    assert assign_shards(single_partition_df, 2).columns == single_partition_df.columns
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_identical_rows_do_not_cause_partition_skew(spark, setting):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sharded_rows = (
            assign_shards(duplicates_df, 3)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_balanced_and_contiguous(sharded_rows, 3)
    assert max(Counter(row.task for row in sharded_rows).values()) <= 1000


def test_shards_are_written_in_slot_order(spark, out):
    write_shards(
        assign_shards(
            make_documents_df(spark, [(doc_id, "text") for doc_id in range(90)]), 3
        ),
        out,
    )
    files = sorted(Path(out, "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(30))


def test_shard_slots_on_full_table(spark, data_dir):
    sharded_df = shard_slots(spark, data_dir)
    assert_balanced_and_contiguous(sharded_df.collect(), 24)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    expected = [
        (
            row.doc_id,
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
            "rows",
            None,
        )
        for row in rows
    ]
    assert_same_rows(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
