"""Drift detection by adversarial validation: if a classifier can separate two sets of flows, their distributions differ."""

from functools import partial
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from wiresift.functions.expressions import aliased_columns
from wiresift.models.matrix import batched_feature_column
from wiresift.models.random_forest import fit_forests
from wiresift.models.scaling import Standardizer
from wiresift.models.tree_inputs import TrainingSet, feature_vector
from wiresift.models.trees import Ensemble
from wiresift.operators.sampling import NUM_FOLDS, SEED, stratified_split
from wiresift.session import run_concurrently

DRIFT_AUC_THRESHOLD = 0.6
NUM_TREES = 50
MAX_DEPTH = 5


def adversarial_validation_auc(
    flows: DataFrame,
    key: str,
    scaler: Standardizer,
    in_second_set: str,
    seed: int = SEED,
) -> float | None:
    """Return a forest's cross-validated ROC AUC for ``in_second_set``, or None if either set has fewer rows than folds."""
    row_counts = flows.agg(
        *aliased_columns(
            first=f"count_if(NOT ({in_second_set}))",
            second=f"count_if({in_second_set})",
        )
    ).first()
    if min(row_counts) < NUM_FOLDS:
        return None
    labelled_df = flows.select(
        key, feature_vector(scaler), *aliased_columns(target=f"double({in_second_set})")
    )
    split_df = stratified_split(labelled_df, key, "target", share=0, seed=seed)
    training_set = TrainingSet.of(
        split_df, key, sum(row_counts), len(scaler.names), 2, seed
    )
    forests = fit_forests(training_set, range(NUM_FOLDS), NUM_TREES, MAX_DEPTH, seed)

    def evaluate_fold(fold: int) -> float:
        forest = tuple(forests[fold])
        votes = batched_feature_column(
            lambda points: Ensemble(*forest).sums(points)[:, 1]
        )
        predictions = training_set.rows.filter(f"fold = {fold}").select(
            "target", votes.alias("rawPrediction")
        )
        return BinaryClassificationEvaluator(labelCol="target", numBins=0).evaluate(
            predictions
        )

    return round(
        fmean(
            run_concurrently(
                flows.sparkSession,
                *(partial(evaluate_fold, fold) for fold in range(NUM_FOLDS)),
            )
        ),
        12,
    )


def is_drift(auc: float | None) -> bool:
    return auc is not None and auc > DRIFT_AUC_THRESHOLD
