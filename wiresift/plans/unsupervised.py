"""Hyperparameter search and training jobs for the unsupervised models."""

import json
import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import aliased_columns
from wiresift.models import search
from wiresift.models.matrix import Matrix
from wiresift.models.unsupervised import (
    CONTAMINATION,
    MODEL_CLASSES,
    TrainingSettings,
    UnsupervisedModels,
)
from wiresift.operators.sampling import SEED
from wiresift.session import run_concurrently, over_wide_rows, create_small_dataframe
from wiresift.sources.files import Source
from wiresift.sources.flow_files import read_matrix
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import read_json

LOGGER = logging.getLogger(__name__)

SEARCH_SUMMARY = "search_summary"
TUNED_PARAMETER_NAMES = {
    "isolation_forest": {"n_estimators", "max_samples", "max_features", "tree_rows"},
    "kmeans": {"n_clusters", "n_init", "max_iter"},
    "autoencoder": {
        *search.LAYER_WIDTHS,
        "learning_rate",
        "batch_size",
        "dropout",
        "epochs",
    },
}


def as_matrix(spark: SparkSession, matrix: Source | Matrix) -> Matrix:
    """Build a ``Matrix`` from a path or DataFrame, or return an existing ``Matrix`` unchanged."""
    return (
        matrix
        if isinstance(matrix, Matrix)
        else Matrix.of(read_matrix(spark, matrix), "record_id")
    )


def read_tuned_parameters(
    spark: SparkSession, path: str | None
) -> dict[str, dict[str, Any]]:
    """Read the best hyperparameters per model from a search summary.

    Models with missing or unreadable parameters are omitted, so they fall back to the defaults.
    """
    if path is None:
        return {}
    try:
        params_by_model = {
            model: entry.get("training_params") or {}
            for model, entry in read_json(spark, path).items()
        }
        return {
            model: params
            for model, params in params_by_model.items()
            if params.keys() == TUNED_PARAMETER_NAMES.get(model)
        }
    except (ValueError, AttributeError) as error:
        LOGGER.warning(
            "Training with default parameters, because %s cannot be read: %s",
            path,
            error,
        )
        return {}


def search_parameters(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    trials: int = search.NUM_TRIALS,
    time_limit: float | None = None,
    k_min: int = 2,
    k_max: int = 20,
    skip: Sequence[str] = (),
    seed: int = SEED,
) -> dict[str, dict[str, Any]]:
    """Run hyperparameter searches for the isolation forest, k-means and autoencoder, excluding models in ``skip``.

    No trial starts after ``time_limit`` seconds. Writes ``search_summary.json``. A failed search is recorded in
    the summary and does not stop the others.
    """
    if unknown_models := set(skip) - set(MODEL_CLASSES):
        raise InputError(
            f"Cannot skip {sorted(unknown_models)}; the models are {list(MODEL_CLASSES)}."
        )
    feature_matrix = as_matrix(spark, matrix)
    searches = search.SEARCHES | {
        "kmeans": partial(search.search_kmeans, k_min=k_min, k_max=k_max)
    }

    def run_search(model: str) -> dict[str, Any]:
        if model in skip:
            return {"status": "skipped"}
        try:
            return {
                "status": "finished",
                **searches[model](feature_matrix, trials, seed, time_limit).summary(),
            }
        except Exception as error:
            LOGGER.warning(
                "The search for %s failed; it will be trained with defaults.",
                model,
                exc_info=True,
            )
            return {"status": "failed", "error": str(error)}

    summary = dict(
        zip(
            searches,
            run_concurrently(
                spark, *(partial(run_search, model) for model in searches)
            ),
        )
    )
    OutputFolder(spark, output_dir).report(SEARCH_SUMMARY, summary)
    return summary


@over_wide_rows
def train_models(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    contamination: float = CONTAMINATION,
    k_min: int = TrainingSettings.k_min,
    k_max: int = TrainingSettings.k_max,
    epochs: int = TrainingSettings.epochs,
    tuned_parameters: str | None = None,
    trees: int = TrainingSettings.trees,
    seed: int = SEED,
    shards: int | None = None,
) -> DataFrame:
    """Train an isolation forest, k-means and an autoencoder on a matrix and return their predictions for each flow.

    ``tuned_parameters`` is the path to a search summary. The autoencoder is averaged across ``shards`` data
    shards, sqrt(rows / 1024) by default. Writes ``models``, ``predictions`` and ``training.json``.
    """
    output = OutputFolder(spark, output_dir)
    params_by_model = read_tuned_parameters(spark, tuned_parameters)
    settings = TrainingSettings(
        contamination, trees, k_min, k_max, epochs, seed, params_by_model, shards
    )
    models, predictions = UnsupervisedModels.fit(as_matrix(spark, matrix), settings)
    count_cols = aliased_columns(
        flows="count(*)",
        **{
            f"{model}_anomalies": f"count_if({model} = -1)"
            for model in models.thresholds
        },
    )
    saved_predictions, counts, kmeans_counts, _ = run_concurrently(
        spark,
        lambda: output.table("predictions", predictions),
        predictions.agg(*count_cols).first,
        predictions.groupBy("kmeans_cluster")
        .count()
        .agg(*aliased_columns(kmeans_anomalies="min(count)"))
        .first,
        lambda: models.save(spark, output.path("models")),
    )
    output.report(
        "training",
        counts.asDict()
        | kmeans_counts.asDict()
        | {"k": len(models.models["kmeans"].centres)},
    )
    return saved_predictions


def tune_and_train(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    trials: int = search.NUM_TRIALS,
    time_limit: float | None = None,
    k_min: int = 2,
    k_max: int = 20,
    skip: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Tune the three unsupervised models, then train each on all flows with its best hyperparameters.

    Writes the outputs of ``search_parameters`` and ``train_models``, and returns one summary row per model.
    """
    output = OutputFolder(spark, output_dir)
    feature_matrix = as_matrix(spark, matrix)
    summary = search_parameters(
        spark, feature_matrix, output_dir, trials, time_limit, k_min, k_max, skip, seed
    )
    summary_path = output.path(f"{SEARCH_SUMMARY}.json")
    train_models(
        spark,
        feature_matrix,
        output_dir,
        k_min=k_min,
        k_max=k_max,
        tuned_parameters=summary_path,
        seed=seed,
    )
    training_report = read_json(spark, output.path("training.json"))
    rows = [
        (
            model,
            search_result.get("trials", 0),
            training_report["flows"],
            json.dumps(search_result.get("best_params", {})),
            search_result.get("best_score"),
            training_report[f"{model}_anomalies"],
        )
        for model, search_result in summary.items()
    ]
    schema = "model string, trials int, flows bigint, best_params string, best_score double, anomalies bigint"
    return create_small_dataframe(spark, rows, schema)
