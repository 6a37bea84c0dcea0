"""Jobs that evaluate a detection run.

A run's tables are joined on ``row_id``, or by row position if their files have no key. Alerts are read from a log
unless the flows already include alert summaries.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import (
    columns,
    finite_or_null,
    literal,
    aliased_columns,
    safe_divide,
)
from wiresift.models.pca import correlations
from wiresift.models.unsupervised import ERROR_PERCENTILE
from wiresift.operators.alignment import filter_valid_vectors, key_presence
from wiresift.operators.correlation import TEXT_LISTS, WINDOW_MS, attach_alerts_by_time
from wiresift.operators.quantiles import quantile
from wiresift.reports import alerts as alert_reports
from wiresift.reports import features as feature_reports
from wiresift.reports import scores, traffic
from wiresift.reports.scores import AUTOENCODER_FLAG, FOREST_FLAG
from wiresift.schemas import DETECTOR_SCORES, FLOW_IDENTITY, PREDICTION, to_ddl
from wiresift.session import run_concurrently, create_small_dataframe
from wiresift.sources.files import Source
from wiresift.sources.flow_files import read_keyed_table, read_matrix
from wiresift.sources.sensor_log import read_alerts
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import materialize, materialize_with_metrics

LOGGER = logging.getLogger(__name__)

KEY = "row_id"
CORRELATED_FEATURES = 30
MAX_LISTED_CLUSTERS = 100_000
SCORE, ERROR = (finite_or_null(column) for column in DETECTOR_SCORES.values())


def _with_alerts(
    flows: DataFrame,
    log: Source | None,
    window_ms: int,
    texts: Sequence[str] = tuple(TEXT_LISTS),
) -> DataFrame:
    if log is None or "has_alert" in flows.columns:
        return flows
    return attach_alerts_by_time(
        flows, read_alerts(flows.sparkSession, log), KEY, texts, window_ms
    )


def align_run(
    spark: SparkSession,
    flows: Source,
    features: Source,
    predictions: Source,
    output_dir: str,
) -> DataFrame:
    """Reconcile a run's flows, features and predictions by key, and return the keys missing from any table.

    Writes ``flows_with_predictions`` and the matched and unmatched counts per table in ``alignment.json``.
    """
    output = OutputFolder(spark, output_dir)
    tables = {
        "flows": read_keyed_table(spark, flows, KEY, FLOW_IDENTITY),
        "features": read_matrix(spark, features, KEY),
        "predictions": read_keyed_table(spark, predictions, KEY, PREDICTION),
    }
    is_matched = " AND ".join(f"in_{name}" for name in tables)
    count_exprs = {
        f"unmatched_{name}": f"count_if(in_{name} AND NOT ({is_matched}))"
        for name in tables
    }
    (keys, totals), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            key_presence(KEY, **tables),
            matched=f"count_if({is_matched})",
            **count_exprs,
        ),
        lambda: output.table(
            "flows_with_predictions", tables["flows"].join(tables["predictions"], KEY)
        ),
    )
    output.report("alignment", totals)
    return keys.filter(f"NOT ({is_matched})")


def _report_metrics(error_threshold: float | None) -> dict[str, str]:
    def count_alerted(flag: str) -> str:
        return f"count_if({flag} AND alert_count > 0)"

    return {
        "total_flows": "count(*)",
        "forest_anomalies": f"count_if({FOREST_FLAG})",
        "autoencoder_anomalies": f"count_if({AUTOENCODER_FLAG})",
        "forest_rate": safe_divide(f"count_if({FOREST_FLAG})", "count(*)"),
        "autoencoder_rate": safe_divide(f"count_if({AUTOENCODER_FLAG})", "count(*)"),
        "score_min": f"min({SCORE})",
        "score_max": f"max({SCORE})",
        "error_min": f"min({ERROR})",
        "error_max": f"max({ERROR})",
        "error_threshold": f"double({literal(error_threshold)})",
        "clusters": "count(DISTINCT kmeans_cluster)",
        "both_anomaly": f"count_if({FOREST_FLAG} AND {AUTOENCODER_FLAG})",
        "agreement_rate": safe_divide(
            "count_if(isolation_forest = autoencoder)", "count(*)"
        ),
        "flows_with_alerts": count_alerted("true"),
        "forest_alerted": count_alerted(FOREST_FLAG),
        "autoencoder_alerted": count_alerted(AUTOENCODER_FLAG),
        "forest_alert_rate": safe_divide(
            count_alerted(FOREST_FLAG), f"count_if({FOREST_FLAG})"
        ),
        "autoencoder_alert_rate": safe_divide(
            count_alerted(AUTOENCODER_FLAG), f"count_if({AUTOENCODER_FLAG})"
        ),
    }


def _count_misaligned_rows(
    flows: DataFrame | None, predictions: DataFrame
) -> dict[str, int]:
    if flows is None:
        return {}
    count_exprs = aliased_columns(
        flows_without_prediction="count_if(NOT in_predictions)",
        predictions_without_flow="count_if(NOT in_flows)",
    )
    counts = (
        key_presence(KEY, flows=flows, predictions=predictions)
        .agg(*count_exprs)
        .first()
        .asDict()
    )
    if any(counts.values()):
        LOGGER.warning("Flows and predictions do not line up: %s", counts)
    return counts


def _cluster_sizes(predictions: DataFrame) -> dict[int, int]:
    sizes = (
        predictions.groupBy("kmeans_cluster")
        .count()
        .orderBy("kmeans_cluster")
        .take(MAX_LISTED_CLUSTERS + 1)
    )
    if len(sizes) > MAX_LISTED_CLUSTERS:
        raise InputError(
            f"The report lists up to {MAX_LISTED_CLUSTERS} clusters; is kmeans_cluster the right column?"
        )
    return dict(sizes)


def evaluate_run(
    spark: SparkSession,
    predictions: Source,
    output_dir: str,
    flows: Source | None = None,
    log: Source | None = None,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Compare a run's predictions across models and, given its flows and a log, against the sensor's alerts.

    Writes ``evaluation.json`` and returns its main metrics as a single-row DataFrame.
    """
    output = OutputFolder(spark, output_dir)
    predictions_df = read_keyed_table(spark, predictions, KEY, PREDICTION)
    flows_df = (
        None if flows is None else read_keyed_table(spark, flows, KEY, FLOW_IDENTITY)
    )
    has_alert_data = flows_df is not None and (
        log is not None or "has_alert" in flows_df.columns
    )

    def with_alert_counts() -> DataFrame:
        if not has_alert_data:
            return predictions_df.withColumns(columns(alert_count="0"))
        return predictions_df.join(
            _with_alerts(flows_df, log, window_ms, texts=()).filter("has_alert"),
            KEY,
            "left",
        )

    enriched_df, error_threshold, cluster_sizes, unmatched_counts = run_concurrently(
        spark,
        with_alert_counts,
        lambda: quantile(predictions_df, ERROR, ERROR_PERCENTILE),
        lambda: _cluster_sizes(predictions_df),
        lambda: _count_misaligned_rows(flows_df, predictions_df),
    )
    metrics = enriched_df.agg(*aliased_columns(**_report_metrics(error_threshold)))
    row = metrics.first()
    output.report(
        "evaluation",
        row.asDict()
        | unmatched_counts
        | {"alerts_correlated": has_alert_data, "cluster_sizes": cluster_sizes},
    )
    return create_small_dataframe(spark, [row], to_ddl(dict(metrics.dtypes)))


def export_anomalies(
    spark: SparkSession,
    predictions: Source,
    flows: Source,
    output_dir: str,
    log: Source | None = None,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Export each model's anomalous flows and their alerts for analyst review.

    For k-means, flows in the smallest cluster count as anomalous. Writes ``anomalous_flows``, with one CSV folder per
    model that found anomalies, and ``anomalous_flows.json``.
    """
    output = OutputFolder(spark, output_dir)
    predictions_df = read_keyed_table(spark, predictions, KEY, PREDICTION)
    anomaly_cluster = scores.smallest_cluster(predictions_df)
    flags = alert_reports.model_flag_conditions(anomaly_cluster)
    flagged_df = read_keyed_table(spark, flows, KEY, FLOW_IDENTITY).join(
        predictions_df.filter(" OR ".join(flags.values())), KEY
    )
    enriched_df = _with_alerts(flagged_df, log, window_ms)
    conditions = {"flows": "true"} | (
        {"with_alerts": "has_alert"} if "has_alert" in enriched_df.columns else {}
    )
    count_exprs = {
        f"{model}_{name}": f"count_if(model = '{model}' AND {condition})"
        for model in flags
        for name, condition in conditions.items()
    }
    anomalies, totals = materialize_with_metrics(
        alert_reports.anomalies_by_model(enriched_df, anomaly_cluster), **count_exprs
    )
    output.csv("anomalous_flows", anomalies, split_by=["model"])
    output.report("anomalous_flows", totals)
    return anomalies


def _feature_tables(features: DataFrame, predictions: DataFrame) -> dict[str, Any]:
    num_features = (
        features.agg(*aliased_columns(width="coalesce(mode(size(features)), 0)"))
        .first()
        .width
    )
    vectors = filter_valid_vectors(features, num_features)
    scored_df = materialize(vectors.join(predictions, KEY))
    return {
        "cluster_profile": partial(
            feature_reports.cluster_profile,
            predictions.join(vectors, KEY, "left"),
            min(num_features, 10),
        ),
        "cluster_projection": partial(feature_reports.cluster_projection, scored_df),
        "feature_contrast": partial(
            feature_reports.feature_contrast, scored_df, min(num_features, 15)
        ),
        "feature_correlation": partial(
            correlations, vectors, min(num_features, CORRELATED_FEATURES)
        ),
        "feature_density": partial(
            feature_reports.feature_densities, scored_df, min(num_features, 6)
        ),
    }


def write_chart_tables(
    spark: SparkSession,
    predictions: Source,
    output_dir: str,
    flows: Source | None = None,
    features: Source | None = None,
    log: Source | None = None,
    window_ms: int = WINDOW_MS,
) -> Sequence[str]:
    """Write a data table for each evaluation chart the inputs support, and return the table names."""
    output = OutputFolder(spark, output_dir)
    predictions_df = read_keyed_table(spark, predictions, KEY, PREDICTION)
    score_reports = [
        scores.score_histograms,
        scores.score_pair_grid,
        scores.errors_by_verdict,
    ]
    score_reports += [scores.model_agreement, scores.cluster_anomaly_rates]
    builders = {
        report.__name__: partial(report, predictions_df) for report in score_reports
    }
    if flows is not None:
        flows_df = read_keyed_table(spark, flows, KEY, FLOW_IDENTITY)
        scored_df = materialize(
            _with_alerts(flows_df, log, window_ms).join(predictions_df, KEY)
        )
        flow_reports = [
            traffic.hourly_anomalies,
            traffic.port_distribution,
            traffic.top_anomalous_sources,
        ]
        flow_reports += [
            traffic.protocol_distribution,
            traffic.duration_distribution,
            traffic.plot_sample,
        ]
        if "has_alert" in scored_df.columns:
            flow_reports += [
                alert_reports.overlap_summary,
                alert_reports.top_alert_texts,
                alert_reports.alert_class_report,
            ]
        builders |= {
            report.__name__: partial(report, scored_df) for report in flow_reports
        }
        builders["top_anomalies"] = partial(
            scores.top_anomalies, predictions_df, flows_df
        )
    if features is not None:
        builders |= _feature_tables(read_matrix(spark, features, KEY), predictions_df)
    run_concurrently(
        spark,
        *(lambda name=name: output.csv(name, builders[name]()) for name in builders),
    )
    return list(builders)
