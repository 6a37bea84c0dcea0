"""Incremental aggregation of hourly flow and anomaly counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiresift.functions.expressions import columns, literal, aliased_columns
from wiresift.reports.traffic import HOURLY_COUNTS, HOURLY_RATES, hourly_anomalies
from wiresift.schemas import PREDICTION
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.files import Source
from wiresift.sources.flow_files import read_keyed_table
from wiresift.sources.tables import BATCH_BYTES, read_stream
from wiresift.streaming.runner import start_batches

HOUR_SCHEMA = """hour_start timestamp_ltz, flows bigint, forest_anomalies bigint, autoencoder_anomalies bigint,
    forest_pct double, autoencoder_pct double"""


def _hourly_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/hours", HOUR_SCHEMA)


def _update_hourly_counts(
    output_dir: str, predictions: DataFrame, batch: DataFrame, batch_no: int
) -> None:
    """Add a batch's counts to the affected hours. Predictions are read only for the batch's ``row_id`` range."""
    hourly_table = _hourly_table(batch.sparkSession, output_dir)
    min_row_id, max_row_id = batch.selectExpr("min(row_id)", "max(row_id)").first()
    batch_predictions = predictions.filter(
        f"row_id BETWEEN {literal(min_row_id)} AND {literal(max_row_id)}"
    )
    counts = hourly_anomalies(batch.join(batch_predictions, "row_id"))
    if batch_no:
        previous_counts = hourly_table.latest("hour_start", before=batch_no).selectExpr(
            "hour_start", "struct(*) AS earlier"
        )
        total_exprs = {
            name: f"{name} + coalesce(earlier.{name}, 0)" for name in HOURLY_COUNTS
        }
        counts = counts.join(previous_counts, "hour_start", "left").select(
            "hour_start", *aliased_columns(**total_exprs)
        )
    hourly_table.write(counts.withColumns(columns(**HOURLY_RATES)), batch_no)
    hourly_table.compact(batch_no, key="hour_start")


def stream_hourly_counts(
    spark: SparkSession,
    flows: Source,
    predictions: Source,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update the ``hours`` table as flows arrive.

    There is no watermark, so late flows are always counted; the table is the only state.
    """
    batch_handler = partial(
        _update_hourly_counts,
        output_dir,
        read_keyed_table(spark, predictions, "row_id", PREDICTION),
    )
    flow_stream = read_stream(spark, flows, "run_flows", batch_bytes).select(
        "row_id", "first_seen"
    )
    return start_batches(flow_stream, batch_handler, output_dir, interval)


def current_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest counts for each hour processed so far."""
    return _hourly_table(spark, output_dir).latest("hour_start")
