"""Shared storage helpers for checkpoints, scratch directories and small files on any Hadoop file system."""

import io
import json
import uuid
from contextlib import closing
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import aliased_columns

# Spark's readers skip directories whose names start with an underscore.
REPLACED = "_replaced"


def _default_checkpoint_dir(spark: SparkSession) -> str:
    """Return a scratch directory on the session's default file system, which all executors must share."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/wiresift"
    )
    if (
        file_system.getUri().getScheme() == "file"
        and not spark.sparkContext._jsc.isLocal()
    ):
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return file_system.makeQualified(hadoop_path).toString()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the directory in use or one on the default file system."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or active_dir
        or _default_checkpoint_dir(spark)
    )
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, where it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute numeric aggregates over it in the same pass."""
    # Avoid the Observation API: in Spark 4.1 it leaves the session unable to serialize ML models for executors.
    observation_name = uuid.uuid4().hex
    observed_df = df.observe(observation_name, *aliased_columns(**aggregates))
    materialized_df = materialize(observed_df)
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply(observation_name)
    )
    return materialized_df, {
        metric_name: metrics.get(index) for index, metric_name in enumerate(aggregates)
    }


def pin_partitions(scan_df: DataFrame) -> DataFrame:
    """Plan a scan's splits and partitions once, so each row has the same partition and position on every pass."""
    spark = scan_df.sparkSession
    planned_rdd = scan_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            planned_rdd, scan_df._jdf.schema(), False
        ),
        spark,
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def matching_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs of the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    uris = (
        status.getPath().toUri() for status in file_system.globStatus(hadoop_path) or []
    )
    return [
        f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}" for uri in uris
    ]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    return count_paths(spark, path) > 0


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise InputError if it does not exist."""
    if not exists(spark, path):
        raise InputError(f"Input not found: {path}")
    return path


def backup_existing_path(spark: SparkSession, path: str) -> str:
    """Move any existing data at ``path`` to the sibling ``_replaced`` directory and return ``path`` for writing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        _, backup_path = _resolve_hadoop_path(
            spark,
            f"{hadoop_path.getParent()}/{REPLACED}/{hadoop_path.getName()}-{uuid.uuid4().hex}",
        )
        if not (
            file_system.mkdirs(backup_path.getParent())
            and file_system.rename(hadoop_path, backup_path)
        ):
            raise InputError(f"The earlier output {path} could not be set aside.")
    return path


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, require_path(spark, path))
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a summary or fitted parameters to a single JSON file."""
    _write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(_read_bytes(spark, path))


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write a model's arrays to a single NumPy archive which, unlike a pickle, cannot execute code on load."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    _write_bytes(spark, path, archive.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(_read_bytes(spark, path))))
