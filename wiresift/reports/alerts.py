"""Reports comparing detectors with sensor alerts. Each takes flows joined with predictions and alert summaries."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wiresift.functions.expressions import (
    array,
    finite_or_null,
    literal,
    aliased_columns,
    safe_divide,
    inline_structs,
    struct,
)
from wiresift.operators.correlation import TEXT_LISTS, TEXT_SEPARATOR
from wiresift.operators.ordering import top_n_rows
from wiresift.reports.classification import (
    BINARY_CLASSES,
    binary_class,
    class_report,
    confusion,
)
from wiresift.reports.scores import FLAGS
from wiresift.schemas import DETECTOR_SCORES

TOP_TEXTS = {"signature": 20, "category": 15}
TEXT_DETECTOR_FILTERS = {
    "signature": FLAGS | {"both": " AND ".join(FLAGS.values())},
    "category": FLAGS,
}


def overlap_summary(flows: DataFrame, flags: dict[str, str] = FLAGS) -> DataFrame:
    """Cross-tabulate each model's predictions against alerts, with proxies for precision and coverage (recall)."""
    crosstabs = array(
        struct(
            model=literal(model),
            flows="count(*)",
            anomaly_alerted=f"count_if({flag} AND has_alert)",
            anomaly_unalerted=f"count_if({flag} AND NOT has_alert)",
            normal_alerted=f"count_if(NOT {flag} AND has_alert)",
            normal_unalerted=f"count_if(NOT {flag} AND NOT has_alert)",
        )
        for model, flag in flags.items()
    )
    proxy_metrics = aliased_columns(
        precision_proxy=safe_divide(
            "anomaly_alerted", "anomaly_alerted + anomaly_unalerted"
        ),
        coverage_proxy=safe_divide(
            "anomaly_alerted", "anomaly_alerted + normal_alerted"
        ),
    )
    return (
        flows.agg(*aliased_columns(crosstabs=crosstabs))
        .selectExpr("inline(crosstabs)")
        .select("*", *proxy_metrics)
    )


def alert_confusion(flows: DataFrame) -> DataFrame:
    """Compute each detector's confusion matrix, using alerts as ground truth for attacks."""
    predicted_labels = {model: binary_class(flag) for model, flag in FLAGS.items()}
    return confusion(flows, binary_class("has_alert"), predicted_labels, BINARY_CLASSES)


def alert_class_report(flows: DataFrame) -> DataFrame:
    """Compute each detector's classification report, using alerts as ground truth for attacks."""
    return class_report(alert_confusion(flows))


def top_alert_texts(flows: DataFrame) -> DataFrame:
    """Return the most frequent alert signatures and categories among each detector's anomalies."""
    text_lists_expr = inline_structs(
        struct(
            kind=literal(kind),
            model=literal(model),
            listed=f"if({flag}, {TEXT_LISTS[kind]}, NULL)",
        )
        for kind, flags in TEXT_DETECTOR_FILTERS.items()
        for model, flag in flags.items()
    )
    counts = (
        flows.selectExpr(text_lists_expr)
        .selectExpr(
            "kind",
            "model",
            f"explode(split(listed, r'{re.escape(TEXT_SEPARATOR)}')) AS piece",
        )
        .groupBy("kind", "model", *aliased_columns(alert_text="trim(piece)"))
        .agg(*aliased_columns(occurrences="count(*)"))
        .filter("alert_text != ''")
    )
    top_texts = top_n_rows(
        counts,
        [desc("occurrences"), "alert_text"],
        max(TOP_TEXTS.values()),
        per=["kind", "model"],
    )
    return top_texts.filter(f"place <= {literal(TOP_TEXTS)}[kind]").select(
        "kind", "model", "place", "alert_text", "occurrences"
    )


def model_flag_conditions(anomaly_cluster: int | None) -> dict[str, str]:
    """Return the SQL anomaly predicate for each of the three models. K-means flags flows in ``anomaly_cluster``."""
    return FLAGS | {"kmeans": f"kmeans_cluster = {literal(anomaly_cluster)}"}


def anomalies_by_model(flows: DataFrame, anomaly_cluster: int | None) -> DataFrame:
    """Return one row per ``model`` and flagged flow, with its ``anomaly_score`` (null if missing or non-finite)."""
    model_results_expr = inline_structs(
        struct(
            model=literal(model),
            anomaly_score=finite_or_null(DETECTOR_SCORES.get(model, "NULL")),
            flagged=flag,
        )
        for model, flag in model_flag_conditions(anomaly_cluster).items()
    )
    return flows.selectExpr(model_results_expr, "*").filter("flagged").drop("flagged")
