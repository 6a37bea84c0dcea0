"""Write job outputs under fixed names in an output directory, backing up existing output on rewrite."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.storage import backup_existing_path, write_json

LOGGER = logging.getLogger("wiresift")

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class OutputFolder:
    """Writes named Parquet tables, CSV, text and JSON reports under ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _vacated(self, name: str) -> str:
        return backup_existing_path(self.spark, self.path(name))

    def table(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.parquet(self._vacated(name), partitionBy=list(split_by) or None)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .to(df.schema.toNullable())
        )

    def csv(self, name: str, df: DataFrame, split_by: Sequence[str] = ()) -> None:
        writer = df.write.options(**CSV_OPTIONS)
        (writer.partitionBy(*split_by) if split_by else writer).csv(self._vacated(name))

    def text(self, name: str, lines_df: DataFrame) -> None:
        lines_df.write.text(self._vacated(name))

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a job's metrics and write them to a JSON file."""
        LOGGER.info("%s: %s", name, metrics)
        write_json(self.spark, self.path(f"{name}.json"), metrics)
