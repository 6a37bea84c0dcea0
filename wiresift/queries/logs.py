"""Queries over the sensor log, its archives and index dumps."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.models.event_encoder import EventEncoder
from wiresift.operators.correlation import attach_alerts_by_id
from wiresift.operators.log_flows import FEATURES, first_flows, with_flow_features
from wiresift.plans import log_anomalies, log_files
from wiresift.reports import logs as reports
from wiresift.reports.traffic import directionality_sample
from wiresift.sources.sensor_log import COUNTERS, alert_events, flow_events, wide_events
from wiresift.sources.tables import read_table
from wiresift.storage import materialize, new_scratch_path

TRIAL_FLOWS = 100_000


def log_flow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's flow events into a typed table."""
    return flow_events(read_table(spark, data_dir, "sensor_log"))


def log_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's alert events into a typed table."""
    return alert_events(read_table(spark, data_dir, "sensor_log"))


def log_wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten events of all types into one table with 20 fields."""
    return wide_events(read_table(spark, data_dir, "sensor_log"))


def log_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion statistics per log file and overall, so that no line is dropped silently."""
    return reports.ingest_stats(read_table(spark, data_dir, "sensor_log"))


def log_first_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100,000 flows with their alert counts, as a subset for quick trial runs."""
    lines = read_table(spark, data_dir, "sensor_log")
    flows, alerts = first_flows(
        flow_events(lines).select("line_id", "flow_id"),
        alert_events(lines),
        TRIAL_FLOWS,
    )
    return attach_alerts_by_id(flows, alerts).select(
        "line_id", "flow_no", "flow_id", "alert_count"
    )


def log_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten volume, timing, protocol and port features for each logged flow."""
    flows = flow_events(read_table(spark, data_dir, "sensor_log"))
    materialized_flows = materialize(
        flows.select("line_id", *COUNTERS, "start_ts", "end_ts", "proto", "dst_port")
    )
    return with_flow_features(materialized_flows).select("line_id", *FEATURES)


def alerts_by_flow_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged flow with a summary of its alerts, joined on ``flow_id``."""
    lines = read_table(spark, data_dir, "sensor_log")
    return attach_alerts_by_id(flow_events(lines), alert_events(lines)).select(
        "line_id",
        "flow_id",
        "alert_count",
        "has_alert",
        "max_alert_severity",
        "worst_severity",
        "alert_signatures",
    )


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of bytes per logged flow."""
    flows = flow_events(read_table(spark, data_dir, "sensor_log"))
    return reports.volume_histogram(
        materialize(flows.select("bytes_toserver", "bytes_toclient"))
    )


def event_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of each string field, which determines how it is encoded."""
    return reports.cardinalities(log_wide_events(spark, data_dir))


def event_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string field, per log file and overall."""
    return reports.estimated_cardinalities(read_table(spark, data_dir, "sensor_log"))


def event_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the first five numeric fields to identify outliers before modelling."""
    return reports.box_statistics(log_wide_events(spark, data_dir))


def event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode event fields numerically and return them in long format, one row per event and field."""
    events = materialize(log_wide_events(spark, data_dir))
    return EventEncoder.fit(events).long_form(events)


def log_anomaly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged flow with its isolation forest prediction and alerts."""
    lines = read_table(spark, data_dir, "sensor_log")
    flows = log_anomalies.score_log_flows(
        spark, lines, new_scratch_path(spark, "log-anomalies")
    )
    prediction_cols = [
        "line_id",
        "flow_id",
        "bytes_total",
        "anomaly_score",
        "is_anomaly",
    ]
    return flows.select(
        *prediction_cols, "alert_count", "max_alert_severity", "alert_signatures"
    )


def log_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log's flows, alerts and anomalies in one row, including the overlap of anomalies and alerts."""
    output_dir = new_scratch_path(spark, "log-anomalies")
    log_anomalies.score_log_flows(
        spark, read_table(spark, data_dir, "sensor_log"), output_dir
    )
    return log_anomalies.read_detection_summary(spark, output_dir)


def log_flow_directionality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of logged flows with their to-server and to-client byte counts and predictions."""
    lines = read_table(spark, data_dir, "sensor_log")
    return directionality_sample(
        log_anomalies.score_log_flows(
            spark, lines, new_scratch_path(spark, "log-anomalies")
        )
    )


def log_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged flow with an anomaly prediction based on its four raw volume counters."""
    lines = read_table(spark, data_dir, "sensor_log")
    flows = log_anomalies.score_log_volumes(
        spark, lines, new_scratch_path(spark, "volume-anomalies")
    )
    return flows.select(
        "line_id",
        "src_ip",
        "dst_ip",
        "proto",
        "ja3",
        *COUNTERS,
        "anomaly_score",
        "anomaly",
    )


def event_outlier_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for events of all types and rank the 15 most anomalous."""
    lines = read_table(spark, data_dir, "sensor_log")
    events = log_anomalies.scan_events(
        spark, lines, new_scratch_path(spark, "event-scan")
    )
    event_cols = ["line_id", "event_type", "src_ip", "dest_port", "signature"]
    return events.select(
        *event_cols, "components", "anomaly_score", "verdict", "top_place"
    )


def log_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each rotated gzip log's integrity and count its total, blank and malformed lines."""
    archives = read_table(spark, data_dir, "log_archives")
    return log_files.audit_log_archives(
        spark, archives, new_scratch_path(spark, "archive-audit")
    )


def log_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid gzip logs into one log with sequential line numbers."""
    archives = read_table(spark, data_dir, "log_archives")
    return log_files.merge_log_archives(
        spark, archives, new_scratch_path(spark, "archive-merge")
    )


def index_dump_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source documents of all readable index dumps as a typed table."""
    dumps = read_table(spark, data_dir, "index_dumps")
    return log_files.export_index_dumps(
        spark, dumps, new_scratch_path(spark, "dump-export")
    )
