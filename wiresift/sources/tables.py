"""Batch and streaming readers for the standard Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wiresift.schemas import TABLES, to_ddl

# Tables whose rows are raw text or files: parsing them costs far more than reading them.
RAW_TABLES = {
    "sensor_log",
    "capture_files",
    "log_archives",
    "index_dumps",
    "labelled_files",
}

BATCH_BYTES = 64 << 30


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key to use all cores if it has too few partitions; otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")
    return spread(df, df.columns[0]) if name in RAW_TABLES else df


def read_stream(
    spark: SparkSession,
    source: str | DataFrame,
    name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files arriving at a path with the schema of table ``name``. A DataFrame is returned unchanged.

    Each micro-batch reads the oldest files up to ``batch_bytes`` (at least one); the rest go to later batches.
    """
    if isinstance(source, DataFrame):
        return source
    return (
        stream_reader(spark, batch_bytes).schema(to_ddl(TABLES[name])).parquet(source)
    )


def stream_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a static table as a single micro-batch, since file modification times do not reflect row order."""
    # Use a glob so the path can be either a single file or a directory.
    return read_stream(spark, f"{data_dir}/{{{name}.parquet}}", name, batch_bytes=None)
