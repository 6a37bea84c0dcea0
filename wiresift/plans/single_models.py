"""Jobs that train, tune or inspect a single unsupervised model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.models import kmeans, search
from wiresift.models.isolation_forest import NUM_TREES, IsolationForest
from wiresift.models.kmeans import KMeans
from wiresift.models.matrix import Matrix
from wiresift.models.unsupervised import TrainingSettings, UnsupervisedModels
from wiresift.operators.sampling import SEED
from wiresift.plans.unsupervised import as_matrix
from wiresift.session import create_small_dataframe
from wiresift.sources.files import Source
from wiresift.sources.sinks import OutputFolder

NUM_CLUSTERS = 10
TOP_FEATURES = 20


def rank_features(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    names: Sequence[str] = (),
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Rank a matrix's features by how often an isolation forest splits on them.

    If ``names`` is empty, features are numbered from 1. Writes the top 20 to ``leading_features.json``.
    """
    feature_matrix = as_matrix(spark, matrix)
    names = names or [f"feature_{i}" for i in range(1, feature_matrix.width + 1)]
    if len(names) != feature_matrix.width:
        raise InputError(
            f"There are {len(names)} names for {feature_matrix.width} features."
        )
    importances = IsolationForest.fit(feature_matrix, trees, seed=seed).importances(
        spark, names
    )
    top_features = importances.filter(f"place <= {TOP_FEATURES}").select(
        "feature", "importance"
    )
    OutputFolder(spark, output_dir).report(
        "leading_features", dict(top_features.collect())
    )
    return importances


def choose_cluster_count(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    k_min: int = TrainingSettings.k_min,
    k_max: int = TrainingSettings.k_max,
    seed: int = SEED,
) -> DataFrame:
    """Select the number of clusters by silhouette score on a sample, then refit k-means on all rows.

    Writes ``cluster_counts`` and the model ``kmeans.npz``.
    """
    output = OutputFolder(spark, output_dir)
    feature_matrix = as_matrix(spark, matrix)
    k_selection = search.select_k(feature_matrix, k_min, k_max, seed)
    KMeans.fit(feature_matrix, k_selection.chosen, seed=seed).save(
        spark, output.path("kmeans.npz")
    )
    scores_df = k_selection.table(spark)
    output.csv("cluster_counts", scores_df)
    return scores_df


def cluster_flows(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    clusters: int = NUM_CLUSTERS,
    starts: int = kmeans.NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means on all rows of a matrix and return each row's cluster and squared distance to its centroid.

    Writes ``assignments`` and the model ``kmeans.npz``.
    """
    output = OutputFolder(spark, output_dir)
    feature_matrix = as_matrix(spark, matrix)
    model = KMeans.fit(feature_matrix, clusters, starts, seed=seed)
    model.save(spark, output.path("kmeans.npz"))
    assignment_cols = {
        "kmeans_cluster": model.cluster(),
        "squared_distance": model.squared_distance(),
    }
    return output.table(
        "assignments",
        feature_matrix.frame.withColumns(assignment_cols).drop("features"),
    )


def train_autoencoder(
    spark: SparkSession,
    matrix: Source | Matrix,
    output_dir: str,
    epochs: int = TrainingSettings.epochs,
    seed: int = SEED,
) -> DataFrame:
    """Train an autoencoder on all rows of a matrix and return its loss and learning rate per epoch.

    Writes each row's reconstruction error to ``errors``, and the weights and threshold to ``models``.
    """
    output = OutputFolder(spark, output_dir)
    feature_matrix = as_matrix(spark, matrix)
    models, reconstruction_errors = UnsupervisedModels.fit(
        feature_matrix, TrainingSettings(epochs=epochs, seed=seed), ["autoencoder"]
    )
    models.save(spark, output.path("models"))
    output.table("errors", reconstruction_errors)
    history = [
        (epoch, feature_matrix.rows, *metrics)
        for epoch, metrics in enumerate(models.models["autoencoder"].history, 1)
    ]
    return create_small_dataframe(
        spark, history, "epoch int, flows bigint, loss double, learning_rate double"
    )


def tune_model(
    spark: SparkSession,
    matrix: Source | Matrix,
    model: str,
    output_dir: str,
    trials: int = search.NUM_TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Tune one model (isolation_forest, kmeans or autoencoder) and refit it on all rows with the best hyperparameters.

    Writes all ``trials``, and the model with its parameters and threshold to ``models``.
    """
    if model not in search.SEARCHES:
        raise InputError(
            f"Unknown model '{model}'; choose from {', '.join(search.SEARCHES)}."
        )
    output = OutputFolder(spark, output_dir)
    feature_matrix = as_matrix(spark, matrix)
    search_result = search.SEARCHES[model](feature_matrix, trials, seed)
    settings = TrainingSettings(
        seed=seed, tuned={model: search_result.training_parameters}
    )
    models, _ = UnsupervisedModels.fit(feature_matrix, settings, [model])
    models.save(spark, output.path("models"))
    trials_df = search_result.table(spark)
    output.csv("trials", trials_df)
    return trials_df
