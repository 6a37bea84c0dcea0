"""Job that explains a saved detection run in terms of its named features."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import columns, literal
from wiresift.models.isolation_forest import IsolationForest
from wiresift.models.pca import correlations
from wiresift.models.preprocessor import FlowPreprocessor
from wiresift.plans.evaluation import CORRELATED_FEATURES
from wiresift.plans.single_models import TOP_FEATURES
from wiresift.reports.features import cluster_profile, feature_densities, feature_means
from wiresift.schemas import PREDICTION
from wiresift.session import run_concurrently, over_wide_rows, create_small_dataframe
from wiresift.sources.files import Source
from wiresift.sources.flow_files import read_keyed_table, read_matrix
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import exists, materialize_with_metrics

LOGGER = logging.getLogger(__name__)

KEY = "record_id"
MAX_DENSITY_FEATURES = 6
MAX_PROFILED_FEATURES = 10


def _feature_names(
    spark: SparkSession, preprocessor: str | None, matrix: DataFrame, num_features: int
) -> list[str]:
    if preprocessor and exists(spark, preprocessor):
        return FlowPreprocessor.load(spark, preprocessor).names
    LOGGER.warning(
        "There is no saved preprocessor; features are named as in the matrix."
    )
    if "features" in matrix.columns:
        return [f"feature_{index}" for index in range(1, num_features + 1)]
    return [name for name in matrix.columns if name != KEY]


def _load_feature_importances(
    spark: SparkSession, models: str | None, names: list[str]
) -> tuple[DataFrame, dict[str, float]]:
    """Return the saved forest's importances and ranked top features, or nulls and an empty dict if it is missing."""
    if models and exists(spark, path := f"{models}/isolation_forest.npz"):
        importances = IsolationForest.load(spark, path).importances(spark, names)
        return importances, dict(
            importances.orderBy("place")
            .select("feature", "importance")
            .take(TOP_FEATURES)
        )
    LOGGER.warning(
        "There is no saved forest; importances are left out, and the first features stand for the leading."
    )
    placeholder_rows = [(name, None, None, None) for name in names]
    return (
        create_small_dataframe(
            spark,
            placeholder_rows,
            "feature string, splits bigint, importance double, place int",
        ),
        {},
    )


def _with_feature_names(
    report: DataFrame, names: Sequence[str], *index_cols: str
) -> DataFrame:
    """Replace the 1-based feature indices in ``index_cols`` with feature names."""
    named_df = report.withColumns(
        columns(
            **{
                column: f"element_at({literal(names)}, {column})"
                for column in index_cols
            }
        )
    )
    return named_df.withColumnRenamed("feature_no", "feature")


@over_wide_rows
def explain_run(
    spark: SparkSession,
    matrix: Source,
    predictions: Source,
    output_dir: str,
    preprocessor: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Report a saved run's forest feature importances and the features that distinguish each model's anomalies.

    No models are refit. Writes ``explanation``, ``leading_features.json``, ``feature_density`` for the top
    features, and ``feature_correlation`` and ``cluster_profile`` for the first features in the matrix.
    """
    output = OutputFolder(spark, output_dir)
    matrix_df = read_keyed_table(spark, matrix, KEY, None)
    scored_df = read_matrix(spark, matrix_df, KEY).join(
        read_keyed_table(spark, predictions, KEY, PREDICTION), KEY
    )
    scored_df, shape = materialize_with_metrics(
        scored_df, width="coalesce(max(size(features)), 0)"
    )
    names = _feature_names(spark, preprocessor, matrix_df, shape["width"])
    if not names or len(names) != shape["width"]:
        raise InputError(
            f"The run names {len(names)} features, but its predicted rows have {shape['width']}."
        )
    importances, top_features = _load_feature_importances(spark, models, names)
    output.report("leading_features", top_features)

    density_features = list(top_features or names)[:MAX_DENSITY_FEATURES]
    density_cols = columns(
        features=f"transform({literal(map(names.index, density_features))}, position -> features[position])"
    )
    builders = {
        "feature_density": lambda: _with_feature_names(
            feature_densities(
                scored_df.withColumns(density_cols), len(density_features)
            ),
            density_features,
            "feature_no",
        ),
        "feature_correlation": lambda: _with_feature_names(
            correlations(scored_df, min(len(names), CORRELATED_FEATURES)),
            names,
            "feature_a",
            "feature_b",
        ),
        "cluster_profile": lambda: _with_feature_names(
            cluster_profile(scored_df, min(len(names), MAX_PROFILED_FEATURES)),
            names,
            "feature_no",
        ),
    }
    means = _with_feature_names(feature_means(scored_df), names, "feature_no")
    output_cols = [*means.columns[:3], *importances.columns[1:], *means.columns[3:]]
    explanation, *_ = run_concurrently(
        spark,
        lambda: output.table(
            "explanation", means.join(importances, "feature").select(*output_cols)
        ),
        *(lambda name=name: output.csv(name, builders[name]()) for name in builders),
    )
    return explanation
