"""Queries for feature engineering and unsupervised modelling on flow records."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import aliased_columns
from wiresift.functions.network import ADDRESS_FEATURES
from wiresift.models.matrix import Matrix
from wiresift.models.preprocessor import FlowPreprocessor, deduplicate_records
from wiresift.models.scaling import best_scaler, evaluate_scalers
from wiresift.plans import explanation, preprocessing, single_models, unsupervised
from wiresift.session import create_small_dataframe
from wiresift.sources.tables import read_table
from wiresift.storage import new_scratch_path


def _fit_preprocessor(
    spark: SparkSession, data_dir: str
) -> tuple[FlowPreprocessor, DataFrame]:
    records = deduplicate_records(read_table(spark, data_dir, "flow_records"))
    return FlowPreprocessor.fit(records), records


def _build_matrix(spark: SparkSession, data_dir: str) -> Matrix:
    preprocessor, records = _fit_preprocessor(spark, data_dir)
    return Matrix.of(preprocessor.transform(records), "record_id")


def flow_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features that replace raw addresses and ports, so that models generalize across networks."""
    records = read_table(spark, data_dir, "flow_records").select(
        "record_id", "src_ip", "dst_ip", "src_port", "dst_port"
    )
    return records.distinct().select("record_id", *aliased_columns(**ADDRESS_FEATURES))


def flow_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the records that belong to a deterministic 10% sample."""
    records = read_table(spark, data_dir, "flow_records")
    return preprocessing.downsample_flows(
        spark, records, None, new_scratch_path(spark, "flow-sample")
    )


def flow_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, encoded and min-max scaled matrix in long format, one row per record and feature."""
    output_dir = new_scratch_path(spark, "flow-matrix")
    matrix = preprocessing.preprocess_flows(
        spark, read_table(spark, data_dir, "flow_records"), None, output_dir
    )
    return FlowPreprocessor.load(spark, f"{output_dir}/preprocessor.json").long_form(
        matrix
    )


def scaler_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the matrix's value range under standard, robust and min-max scaling, and flag the narrowest."""
    preprocessor, records = _fit_preprocessor(spark, data_dir)
    trials = evaluate_scalers(records, preprocessor.encoded())
    rows = [
        (t.scaler, t.min_value, t.max_value, t.score, t is best_scaler(trials))
        for t in trials
    ]
    return create_small_dataframe(
        spark,
        rows,
        "scaler string, min_value double, max_value double, score double, chosen boolean",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how often the isolation forest splits on them."""
    preprocessor, records = _fit_preprocessor(spark, data_dir)
    matrix = Matrix.of(preprocessor.transform(records), "record_id")
    return single_models.rank_features(
        spark, matrix, new_scratch_path(spark, "forest"), preprocessor.names
    )


def kmeans_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia and silhouette scores for 2 to 10 clusters; refit the best model on all records and save it."""
    return single_models.choose_cluster_count(
        spark, _build_matrix(spark, data_dir), new_scratch_path(spark, "cluster-count")
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=10 and return each record's cluster and squared distance to its centroid."""
    return single_models.cluster_flows(
        spark, _build_matrix(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autoencoder's loss and learning rate per epoch; save the model and its reconstruction errors."""
    return single_models.train_autoencoder(
        spark, _build_matrix(spark, data_dir), new_scratch_path(spark, "autoencoder")
    )


def forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 isolation forest hyperparameter trials, scored by how well they separate the flows."""
    return single_models.tune_model(
        spark,
        _build_matrix(spark, data_dir),
        "isolation_forest",
        new_scratch_path(spark, "search"),
    )


def kmeans_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 k-means hyperparameter trials, scored by cluster separation."""
    return single_models.tune_model(
        spark,
        _build_matrix(spark, data_dir),
        "kmeans",
        new_scratch_path(spark, "search"),
    )


def autoencoder_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 20 autoencoder architecture and hyperparameter trials, scored by reconstruction error."""
    return single_models.tune_model(
        spark,
        _build_matrix(spark, data_dir),
        "autoencoder",
        new_scratch_path(spark, "search"),
    )


def unsupervised_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an isolation forest, k-means and an autoencoder, and return their predictions for each record."""
    return unsupervised.train_models(
        spark, _build_matrix(spark, data_dir), new_scratch_path(spark, "training")
    )


def tuned_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and train each unsupervised model, and return its best hyperparameters and anomaly count."""
    return unsupervised.tune_and_train(
        spark, _build_matrix(spark, data_dir), new_scratch_path(spark, "tuned-training")
    )


def saved_run_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a run, then report each feature's isolation forest splits and mean by predicted class."""
    run_dir = new_scratch_path(spark, "explained-run")
    preprocessing.preprocess_flows(
        spark, read_table(spark, data_dir, "flow_records"), None, run_dir
    )
    unsupervised.train_models(spark, f"{run_dir}/matrix", run_dir)
    return explanation.explain_run(
        spark,
        f"{run_dir}/matrix",
        f"{run_dir}/predictions",
        f"{run_dir}/reports",
        f"{run_dir}/preprocessor.json",
        f"{run_dir}/models",
    )
