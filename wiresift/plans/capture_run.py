"""End-to-end pipeline from capture files to scored flows and reports, with resumable stages."""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.models.search import NUM_TRIALS
from wiresift.models.unsupervised import CONTAMINATION, TrainingSettings
from wiresift.operators.correlation import attach_alerts_by_time
from wiresift.operators.ordering import number_rows
from wiresift.operators.sampling import SEED
from wiresift.plans import evaluation, unsupervised
from wiresift.plans.flow_extraction import extract_flows
from wiresift.plans.preprocessing import preprocess_flows
from wiresift.schemas import FLOW, FLOW_IDENTITY, PREDICTION
from wiresift.session import run_concurrently
from wiresift.sources.files import Source
from wiresift.sources.flow_files import read_keyed_table
from wiresift.sources.sensor_log import read_alerts
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import read_json, write_json

LOGGER = logging.getLogger(__name__)

STAGES = ("extract", "preprocess", "search", "train", "evaluate")
CAPTURE_KEY = {"file_path": "string", "packet_no": "bigint", "origin": "string"}


class _StageRunner:
    """Runs a stage unless it is skipped or its completion marker matches the current settings and upstream result."""

    def __init__(self, output: OutputFolder, skip: Sequence[str]) -> None:
        if unknown_stages := set(skip) - set(STAGES):
            raise InputError(
                f"Cannot skip {sorted(unknown_stages)}; the stages are {list(STAGES)}."
            )
        self.output = output
        self.skip = skip
        self.last_result = None

    def run(self, name: str, stage_fn: Callable[[], Any], **settings: Any) -> None:
        spark = self.output.spark
        marker_path = self.output.path(f"stages/{name}.json")
        try:
            marker = read_json(spark, marker_path)
        except ValueError:
            marker = {}
        json_settings = {
            key: "DataFrame" if isinstance(value, DataFrame) else value
            for key, value in settings.items()
        }
        inputs = {"settings": json_settings, "after": self.last_result}
        if name in self.skip or marker.get("inputs") == inputs:
            LOGGER.info("Stage %s is not run again.", name)
        else:
            write_json(spark, marker_path, {})
            stage_fn()
            marker = {"inputs": inputs, "result": uuid.uuid4().hex}
            write_json(spark, marker_path, marker)
        self.last_result = marker.get("result")


def run_capture_analysis(
    spark: SparkSession,
    attack: Source,
    benign: str | None,
    run_dir: str,
    log: Source | None = None,
    sample_rate: float | None = None,
    max_flows: int | None = None,
    contamination: float = CONTAMINATION,
    k_min: int = TrainingSettings.k_min,
    k_max: int = TrainingSettings.k_max,
    epochs: int = TrainingSettings.epochs,
    search: bool = False,
    trials: int = NUM_TRIALS,
    time_limit: float | None = None,
    charts: bool = False,
    skip: Sequence[str] = (),
    skip_search: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame | None:
    """Extract and preprocess flows from capture files, train three models, correlate alerts and write reports.

    The stages extract, preprocess, search (only with ``search``), train and evaluate write to the folders ``flows``,
    ``features``, ``training`` and ``reports``. Rerunning with the same ``run_dir`` reuses completed stages,
    and stages in ``skip`` never run. Models in ``skip_search`` use their default hyperparameters. Alerts are
    attached only if ``log`` is provided. Returns the scored flows, or None if evaluation is skipped.
    """
    output = OutputFolder(spark, run_dir)
    runner = _StageRunner(output, skip)
    records_path = output.path("flows/records")
    matrix_path = output.path("features/matrix")
    training_dir = output.path("training")
    reports_dir = output.path("reports")
    tuned_params_path = (
        f"{training_dir}/{unsupervised.SEARCH_SUMMARY}.json" if search else None
    )

    def extract() -> None:
        flows = extract_flows(
            spark, attack, benign, output.path("flows"), sample_rate, max_flows, seed
        )
        output.table(
            "flows/records", number_rows(flows, ["file_path", "packet_no"], "record_id")
        )

    def preprocess() -> None:
        preprocess_flows(
            spark,
            read_keyed_table(spark, records_path, "record_id", FLOW),
            None,
            output.path("features"),
        )

    def tune() -> None:
        unsupervised.search_parameters(
            spark,
            matrix_path,
            training_dir,
            trials,
            time_limit,
            k_min,
            k_max,
            skip_search,
            seed,
        )

    def train() -> None:
        unsupervised.train_models(
            spark,
            matrix_path,
            training_dir,
            contamination,
            k_min,
            k_max,
            epochs,
            tuned_params_path,
            seed=seed,
        )

    def evaluate() -> None:
        flows = read_keyed_table(
            spark, records_path, "row_id", CAPTURE_KEY | FLOW_IDENTITY
        )
        predictions = read_keyed_table(
            spark, f"{training_dir}/predictions", "row_id", PREDICTION
        )
        if log is not None:
            flows = attach_alerts_by_time(flows, read_alerts(spark, log))
        flows = output.table(
            "reports/judged_flows", flows.join(predictions, "row_id")
        ).select(*flows.columns)
        run_concurrently(
            spark,
            lambda: evaluation.evaluate_run(spark, predictions, reports_dir, flows),
            lambda: evaluation.export_anomalies(spark, predictions, flows, reports_dir),
        )
        if charts:
            evaluation.write_chart_tables(
                spark, predictions, f"{reports_dir}/charts", flows, matrix_path
            )

    runner.run(
        "extract",
        extract,
        attack=attack,
        benign=benign,
        sample_rate=sample_rate,
        max_flows=max_flows,
        seed=seed,
    )
    runner.run("preprocess", preprocess)
    if search:
        search_settings = {
            "trials": trials,
            "time_limit": time_limit,
            "skipped": sorted(skip_search),
        }
        runner.run("search", tune, **search_settings, k_min=k_min, k_max=k_max)
    runner.run(
        "train",
        train,
        contamination=contamination,
        k_min=k_min,
        k_max=k_max,
        epochs=epochs,
    )
    runner.run("evaluate", evaluate, log=log, charts=charts)
    return (
        None
        if "evaluate" in skip
        else spark.read.parquet(f"{reports_dir}/judged_flows")
    )
