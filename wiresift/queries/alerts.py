"""Queries that evaluate a detection run against sensor alerts, joined on endpoints and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import is_finite
from wiresift.operators.correlation import TEXT_LISTS, attach_alerts_by_time
from wiresift.plans import evaluation
from wiresift.reports import alerts, classification
from wiresift.schemas import ENDPOINTS
from wiresift.sources.sensor_log import alert_events
from wiresift.sources.tables import read_table
from wiresift.storage import new_scratch_path

# Negate the isolation forest score so that higher values are more anomalous.
ANOMALY_SCORE = "(-isolation_forest_score)"


def _flows_with_alerts(
    spark: SparkSession, data_dir: str, text_cols: Sequence[str] = ()
) -> DataFrame:
    sensor_alerts = alert_events(read_table(spark, data_dir, "sensor_log"))
    return attach_alerts_by_time(
        read_table(spark, data_dir, "run_flows"), sensor_alerts, texts=text_cols
    )


def _flows_with_predictions(
    spark: SparkSession, data_dir: str, text_cols: Sequence[str] = ()
) -> DataFrame:
    return _flows_with_alerts(spark, data_dir, text_cols).join(
        read_table(spark, data_dir, "run_predictions"), "row_id"
    )


def _scored_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flows_with_predictions(spark, data_dir).filter(is_finite(ANOMALY_SCORE))


def alerts_by_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alerts that match each flow's endpoints and protocol and occur within five seconds of it."""
    flows = _flows_with_alerts(spark, data_dir, list(TEXT_LISTS))
    return flows.select(
        "row_id", "alert_count", "has_alert", "max_alert_severity", *TEXT_LISTS.values()
    )


def alert_overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overlap between each detector's anomalies and the flows with alerts."""
    return alerts.overlap_summary(_flows_with_predictions(spark, data_dir))


def alert_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 2x2 confusion matrix for each detector, using alerts as ground truth."""
    return alerts.alert_confusion(_flows_with_predictions(spark, data_dir))


def alert_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each detector, using alerts as ground truth."""
    return alerts.alert_class_report(_flows_with_predictions(spark, data_dir))


def top_alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent alert signatures and categories among each detector's anomalies."""
    return alerts.top_alert_texts(
        _flows_with_predictions(spark, data_dir, list(TEXT_LISTS))
    )


def alert_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves for the isolation forest score, using alerts as ground truth."""
    return classification.roc_pr_curves(
        _scored_flows(spark, data_dir), ANOMALY_SCORE, "has_alert"
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positives across isolation forest score thresholds."""
    return classification.threshold_sweep(
        _scored_flows(spark, data_dir), ANOMALY_SCORE, "has_alert"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve that maps isolation forest scores to alert probabilities."""
    curve = classification.calibration_curve(
        _scored_flows(spark, data_dir), ANOMALY_SCORE, "has_alert"
    )
    return curve.withColumnRenamed("positives", "alerted")


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's key metrics in one row: anomaly counts, score ranges, model agreement and alert rates."""
    predictions, flows, log = (
        read_table(spark, data_dir, name)
        for name in ("run_predictions", "run_flows", "sensor_log")
    )
    return evaluation.evaluate_run(
        spark, predictions, new_scratch_path(spark, "evaluation"), flows, log
    )


def anomalous_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's anomalous flows with their matching alerts."""
    predictions, flows, log = (
        read_table(spark, data_dir, name)
        for name in ("run_predictions", "run_flows", "sensor_log")
    )
    anomalies = evaluation.export_anomalies(
        spark, predictions, flows, new_scratch_path(spark, "anomalies"), log
    )
    prediction_cols = ["model", "row_id", "anomaly_score", "kmeans_cluster"]
    return anomalies.select(
        *prediction_cols,
        *ENDPOINTS,
        "first_seen",
        "alert_count",
        "max_alert_severity",
        "alert_signatures"
    )
