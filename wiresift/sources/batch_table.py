"""A persistent Parquet table written incrementally in numbered batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wiresift.functions.expressions import aliased_columns
from wiresift.storage import count_paths, exists, backup_existing_path

SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
COMPACTION_FAN_IN = 8
# Each directory name ends with the number of the last batch it contains.
LAST_BATCH = "bigint(regexp_extract(_metadata.file_path, '([0-9]+)/[^/]+$', 1))"


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch, numbered consecutively from 0. A ``_SUCCESS`` marker commits each batch.

    Rewriting a batch number overwrites that partition, so retries after an interruption do not create duplicates.
    ``compact`` performs tiered compaction, merging ranges of 8 batches, 64 batches and so on under ``_merged``.
    Readers use these in place of the original partitions, so they open few directories even with many batches.
    """

    spark: SparkSession
    folder: str
    schema: str | StructType

    def next_batch(self) -> int:
        return count_paths(self.spark, f"{self.folder}/batch=*/_SUCCESS")

    def _path(self, start: int, size: int = 1) -> str:
        return (
            f"{self.folder}/batch={start}"
            if size == 1
            else f"{self.folder}/_merged/{start}-{start + size - 1}"
        )

    def _store(self, df: DataFrame, path: str) -> None:
        df.write.option(SUCCESS_MARKER_CONF, True).parquet(
            backup_existing_path(self.spark, path)
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        self._store(df, self._path(batch_no))

    def _covering(self, start: int, size: int, before: int) -> Iterator[str]:
        """Yield the minimal set of directories covering a batch range, limited to batch numbers below ``before``."""
        if (
            size == 1
            or start + size <= before
            and exists(self.spark, f"{self._path(start, size)}/_SUCCESS")
        ):
            yield self._path(start, size)
        else:
            yield from self._parts_of(start, size, before)

    def _parts_of(self, start: int, size: int, before: int) -> Iterator[str]:
        for subrange_start in range(
            start, min(start + size, before), size // COMPACTION_FAN_IN
        ):
            yield from self._covering(subrange_start, size // COMPACTION_FAN_IN, before)

    def _rows(self, paths: list[str], key: str | None) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        if key is None or len(paths) == 1:
            return df
        versions = df.select(key, *aliased_columns(row="struct(*)", batch=LAST_BATCH))
        return (
            versions.groupBy(key)
            .agg(*aliased_columns(row="max_by(row, batch)"))
            .select("row.*")
        )

    def _before(self, before: int | None) -> list[str]:
        before = self.next_batch() if before is None else before
        return list(
            self._parts_of(0, COMPACTION_FAN_IN ** (1 + before.bit_length()), before)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below ``before``. The result is empty if none were written."""
        return self._rows(self._before(before), None)

    def read_batch(self, *batch_nos: int) -> DataFrame:
        return self._rows(list(map(self._path, batch_nos)), None)

    def latest(self, key: str, before: int | None = None) -> DataFrame:
        """Return the latest row for each ``key``, by batch number."""
        return self._rows(self._before(before), key)

    def compact(
        self, batch_no: int, key: str | None = None, order: Sequence[str] = ()
    ) -> None:
        """Compact the batch ranges ending at ``batch_no``. If ``key`` is given, keep only the latest row per key.

        Rows are range-partitioned and sorted by ``order`` to enable data skipping for filters on those columns.
        """
        size, stop = COMPACTION_FAN_IN, batch_no + 1
        while stop % size == 0:
            df = self._rows(list(self._parts_of(stop - size, size, stop)), key)
            df = (
                df.repartitionByRange(*order).sortWithinPartitions(*order)
                if order
                else df.hint("rebalance")
            )
            self._store(df, self._path(stop - size, size))
            size *= COMPACTION_FAN_IN
