"""Streaming ingestion of a sensor log into typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiresift.functions.expressions import (
    columns,
    literal,
    aliased_columns,
    struct,
    utc_date,
)
from wiresift.session import run_concurrently
from wiresift.sources import sensor_log
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.files import Source
from wiresift.sources.sensor_log import ALERT_FIELDS, EVENT, FLOW_FIELDS, IS_BLANK
from wiresift.sources.tables import BATCH_BYTES
from wiresift.storage import materialize
from wiresift.streaming.runner import start_batches

# Every ingested line has these columns, followed by the table-specific ones.
COMMON_SCHEMA = "line_id bigint, event_type string, flow_id bigint, event_ts timestamp_ltz, event_date date"
COMMON_FIELDS = {
    "event_type": EVENT.text("event_type"),
    "flow_id": EVENT.number("flow_id"),
    "event_ts": EVENT.instant("timestamp"),
}
RAW_LINE = {"log_file": "log_file", "line_text": "line_text"}
TABLE_FIELDS = {
    "flows": FLOW_FIELDS,
    "alerts": ALERT_FIELDS,
    "other": RAW_LINE,
    "quarantine": RAW_LINE,
}
TARGET_TABLE_EXPR = """CASE WHEN event IS NULL THEN 'quarantine' WHEN event_type = 'flow' THEN 'flows'
    WHEN event_type = 'alert' THEN 'alerts' ELSE 'other' END"""


def _target_table(spark: SparkSession, output_dir: str, target: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/{target}", COMMON_SCHEMA)


def _ingest_batch(output_dir: str, batch: DataFrame, batch_no: int) -> None:
    """Parse a batch once and write it to the four target tables."""
    lines = sensor_log.parse_lines(
        sensor_log.with_line_ids(batch, batch_no).filter(f"NOT {IS_BLANK}")
    )
    routed = lines.withColumns(columns(**COMMON_FIELDS)).withColumns(
        columns(target=TARGET_TABLE_EXPR, event_date=utc_date("event_ts"))
    )
    common_cols = ["line_id", *COMMON_FIELDS, "event_date"]
    struct_exprs = {}
    for target, fields in TABLE_FIELDS.items():
        specific_fields = {
            name: sql for name, sql in fields.items() if name not in common_cols
        }
        struct_exprs[target] = (
            f"if(target = '{target}', {struct(**specific_fields)}, NULL)"
        )
    parsed = materialize(
        routed.select(*common_cols, "target", *aliased_columns(**struct_exprs))
    )

    def write_target(target: str) -> None:
        target_df = parsed.filter(f"target = '{target}'").select(
            *common_cols, f"{target}.*"
        )
        _target_table(batch.sparkSession, output_dir, target).write(target_df, batch_no)

    run_concurrently(
        batch.sparkSession, *(partial(write_target, target) for target in TABLE_FIELDS)
    )


def stream_log(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream lines from a log directory into the ``flows``, ``alerts``, ``other`` and ``quarantine`` tables."""
    lines = sensor_log.read_log_stream(spark, log, batch_bytes)
    return start_batches(
        lines, partial(_ingest_batch, output_dir), output_dir, interval
    )


def read_ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the common columns and ``target`` table name of every ingested line."""
    tables = [
        _target_table(spark, output_dir, target)
        .read()
        .selectExpr(
            "line_id", f"{literal(target)} AS target", *COMMON_FIELDS, "event_date"
        )
        for target in TABLE_FIELDS
    ]
    return reduce(DataFrame.union, tables)
