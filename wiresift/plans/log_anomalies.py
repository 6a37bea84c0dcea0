"""Jobs that detect anomalies in a sensor log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import columns, literal, aliased_columns
from wiresift.models.event_encoder import EventEncoder
from wiresift.models.isolation_forest import NEUTRAL_SCORE, NUM_TREES, IsolationForest
from wiresift.models.matrix import Matrix
from wiresift.models.pca import VARIANCE_TO_KEEP, PrincipalComponents
from wiresift.models.scaling import Standardizer
from wiresift.operators.correlation import attach_alerts_by_id
from wiresift.operators.histograms import histograms
from wiresift.operators.log_flows import FEATURES, first_flows, with_flow_features
from wiresift.operators.quantiles import quantile
from wiresift.operators.sampling import SEED
from wiresift.reports.alerts import overlap_summary
from wiresift.reports.logs import LINE_KIND, LOG_HISTOGRAM_BINS
from wiresift.reports.traffic import directionality_sample
from wiresift.schemas import to_ddl
from wiresift.session import run_concurrently, create_small_dataframe
from wiresift.sources import sensor_log
from wiresift.sources.files import Source
from wiresift.sources.sensor_log import COUNTERS, EVENT, FLOW_FIELDS, read_log
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import (
    materialize,
    materialize_with_metrics,
    read_json,
    write_json,
)

LOG_CONTAMINATION = 0.01
EVENT_TREES = 100
TOP_EVENTS = 15


@dataclass(frozen=True)
class ScaledForest:
    """An isolation forest on standardized columns; scores strictly below ``threshold`` are anomalies."""

    scaler: Standardizer
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        feature_cols: list[str],
        contamination: float,
        trees: int,
        seed: int,
    ) -> tuple["ScaledForest", DataFrame]:
        """Fit on materialized flows and return the model and the flows with an ``anomaly_score`` column."""
        scaler = Standardizer.fit(flows, feature_cols, fill_with_median=False)
        matrix = Matrix(
            flows.withColumns(columns(features=scaler.vector())),
            "line_id",
            flows.count(),
            len(feature_cols),
        )
        if not matrix.rows:
            raise InputError("The log holds no flow event.")
        forest = IsolationForest.fit(matrix, trees, seed=seed)
        scored_df = materialize(
            matrix.frame.withColumn("anomaly_score", forest.score(matrix.spark)).drop(
                "features"
            )
        )
        return (
            cls(scaler, forest, quantile(scored_df, "anomaly_score", contamination)),
            scored_df,
        )

    def score(self, flows: DataFrame) -> DataFrame:
        vectors = flows.withColumns(columns(features=self.scaler.vector()))
        return vectors.withColumn(
            "anomaly_score", self.forest.score(flows.sparkSession)
        ).drop("features")

    @property
    def is_anomaly(self) -> str:
        return f"(anomaly_score < {literal(self.threshold)})"

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.scaler.save(spark, f"{model_dir}/scaler.json")
        self.forest.save(spark, f"{model_dir}/forest.npz")
        write_json(
            spark,
            f"{model_dir}/model.json",
            {"features": self.scaler.names, "threshold": self.threshold},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ScaledForest":
        scaler = Standardizer.load(spark, f"{model_dir}/scaler.json")
        forest = IsolationForest.load(spark, f"{model_dir}/forest.npz")
        return cls(
            scaler, forest, read_json(spark, f"{model_dir}/model.json")["threshold"]
        )


def _write_summary(output: OutputFolder, flows: DataFrame, alerts: DataFrame) -> None:
    overlap, alert_counts = run_concurrently(
        output.spark,
        overlap_summary(flows, {"isolation_forest": "is_anomaly = 1"}).first,
        alerts.agg(
            *aliased_columns(
                alerts_loaded="count(*)", unique_alert_flows="count(DISTINCT flow_id)"
            )
        ).first,
    )
    summary = {
        "flows_loaded": overlap.flows,
        **alert_counts.asDict(),
        "anomalous_flows": overlap.anomaly_alerted + overlap.anomaly_unalerted,
        "alerted_flows": overlap.anomaly_alerted + overlap.normal_alerted,
        "anomaly_alert_overlap": overlap.anomaly_alerted,
        "precision_proxy": overlap.precision_proxy,
        "alert_coverage_proxy": overlap.coverage_proxy,
    }
    output.report("summary", summary)
    crosstab_rows = [
        (1, True, overlap.anomaly_alerted),
        (1, False, overlap.anomaly_unalerted),
        (0, True, overlap.normal_alerted),
        (0, False, overlap.normal_unalerted),
    ]
    crosstab = create_small_dataframe(
        output.spark, crosstab_rows, "is_anomaly int, has_alert boolean, flows bigint"
    )
    output.csv("anomalies_by_alert", crosstab)


def score_log_flows(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    contamination: float = LOG_CONTAMINATION,
    trees: int = NUM_TREES,
    max_flows: int | None = None,
    seed: int = SEED,
    plot_sample: bool = False,
) -> DataFrame:
    """Score every logged flow with an isolation forest and join alerts on flow ID.

    Writes ``flows_with_anomalies``, ``summary.json``, ``histograms``, ``anomalies_by_alert`` and the ``model``.
    With ``plot_sample``, also writes ``directionality``, a 5,000-flow sample for plotting bytes sent vs. received.
    """
    output = OutputFolder(spark, output_dir)
    lines = read_log(spark, log)
    flows = sensor_log.flow_events(lines)
    alerts = sensor_log.alert_events(lines).select(
        "line_id", "flow_id", "signature", "severity"
    )
    if max_flows is not None:
        flows, alerts = first_flows(flows, alerts, max_flows)
    flow_features, alerts = run_concurrently(
        spark,
        lambda: with_flow_features(materialize(flows)),
        lambda: materialize(alerts),
    )
    model, scored_df = ScaledForest.fit(
        flow_features, list(FEATURES), contamination, trees, seed
    )
    predictions = attach_alerts_by_id(
        scored_df.withColumns(columns(is_anomaly=f"int({model.is_anomaly})")), alerts
    )
    histogram_cols = {name: name for name in ("bytes_total", "anomaly_score")}
    run_concurrently(
        spark,
        lambda: output.csv("flows_with_anomalies", predictions),
        lambda: _write_summary(output, predictions, alerts),
        lambda: output.csv(
            "histograms", histograms(scored_df, histogram_cols, LOG_HISTOGRAM_BINS)
        ),
        lambda: model.save(spark, output.path("model")),
    )
    if plot_sample:
        output.csv("directionality", directionality_sample(predictions, seed=seed))
    return predictions


def read_detection_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the summary written by ``score_log_flows`` as a single-row DataFrame."""
    summary = read_json(spark, OutputFolder(spark, output_dir).path("summary.json"))
    schema = {
        name: "double" if name.endswith("_proxy") else "bigint" for name in summary
    }
    return create_small_dataframe(spark, [tuple(summary.values())], to_ddl(schema))


def score_log_volumes(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    contamination: float = LOG_CONTAMINATION,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Flag anomalous flows in the log based on their four raw volume counters.

    Writes ``flows_with_verdicts`` and ``lines.json``, which includes the number of skipped lines.
    """
    output = OutputFolder(spark, output_dir)
    fields = FLOW_FIELDS | {"dst_ip": EVENT.text("dest_ip"), "ja3": EVENT.text("ja3")}
    classified_df = sensor_log.parse_lines(read_log(spark, log)).withColumns(
        columns(kind=LINE_KIND)
    )
    lines, counts = materialize_with_metrics(
        classified_df.filter("kind IN ('flows', 'blank', 'malformed')").select(
            "line_id", "kind", *aliased_columns(**fields)
        ),
        flows="count_if(kind = 'flows')",
        skipped_lines="count_if(kind != 'flows')",
    )
    output.report("lines", counts)
    model, scored_df = ScaledForest.fit(
        lines.filter("kind = 'flows'").drop("kind"),
        COUNTERS,
        contamination,
        trees,
        seed,
    )
    predictions = scored_df.withColumns(
        columns(anomaly=f"if({model.is_anomaly}, -1, 1)")
    )
    output.csv("flows_with_verdicts", predictions)
    return predictions


def scan_events(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    variance: float = VARIANCE_TO_KEEP,
    trees: int = EVENT_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Detect anomalous events of any type by encoding them, applying PCA and scoring with an isolation forest.

    A negative ``anomaly_score`` marks an anomaly; the 15 lowest scores are ranked in ``top_place``. Writes
    ``event_scores``, ``explained_variance``, ``events.json`` and the fitted ``encoder``.
    """
    output = OutputFolder(spark, output_dir)
    events, input_metrics = materialize_with_metrics(
        sensor_log.wide_events(read_log(spark, log)), events="count(*)"
    )
    if not input_metrics["events"]:
        raise InputError("The log holds no event.")
    encoder = EventEncoder.fit(events)
    output_cols = [
        "line_id",
        "event_type",
        "src_ip",
        "dest_port",
        "alert_signature AS signature",
    ]
    encoded_df = encoder.transform(events).selectExpr(
        *output_cols, "if(size(features) = 0, array(0D), features) AS features"
    )
    pca = PrincipalComponents.fit(encoded_df)
    num_components = pca.needed_for(variance)
    # If all events are identical, there are no principal components and the forest flags no anomalies.
    reduced_df = (
        encoded_df.withColumn("features", pca.coordinates(num_components))
        if num_components
        else encoded_df
    )
    matrix = Matrix.of(reduced_df, "line_id")
    score = IsolationForest.fit(matrix, trees, seed=seed).score(spark) - NEUTRAL_SCORE
    projection_exprs = {
        f"pc{axis + 1}": f"features[{axis}]" for axis in range(min(num_components, 2))
    }
    scored_df, counts = materialize_with_metrics(
        matrix.frame.withColumn("anomaly_score", score)
        .withColumns(columns(**projection_exprs))
        .drop("features"),
        anomalous="count_if(anomaly_score < 0)",
        normal="count_if(anomaly_score >= 0)",
    )
    top_event_ids = [
        row.line_id
        for row in scored_df.orderBy("anomaly_score", "line_id").take(TOP_EVENTS)
    ]
    result_cols = columns(
        components=str(num_components),
        verdict="if(anomaly_score < 0, -1, 1)",
        top_place=f"int(nullif(array_position({literal(top_event_ids)}, line_id), 0))",
    )
    result = scored_df.withColumns(result_cols)
    run_concurrently(
        spark,
        lambda: output.table("event_scores", result),
        lambda: output.csv(
            "explained_variance", pca.explained_variance(spark, variance)
        ),
        lambda: encoder.save(spark, output.path("encoder")),
    )
    output.report("events", counts | {"components": num_components})
    return result
