"""Helpers for configuring a SparkSession, creating small DataFrames and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark renders every query plan and AQE update for listeners, which is slow in the default explain mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, which codegen would otherwise emit for wide projections.
    HUGE_METHOD_LIMIT_CONF: "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other classic session."""
    builder = SparkSession.builder.appName("wiresift").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def over_wide_rows(job: Callable) -> Callable:
    """Decorate a job to run with the recommended codegen method size limit, unless its session already sets one.

    Without it, whole-stage codegen fuses dozens of feature expressions into a method too large to JIT-compile.
    """

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        session_or_df = next(
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, SparkSession | DataFrame)
        )
        spark = (
            session_or_df.sparkSession
            if isinstance(session_or_df, DataFrame)
            else session_or_df
        )
        with default_setting(
            spark, HUGE_METHOD_LIMIT_CONF, SETTINGS[HUGE_METHOD_LIMIT_CONF]
        ):
            return job(*args, **kwargs)

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that short jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from small, fixed-size data such as fitted parameters, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
