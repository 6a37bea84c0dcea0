"""Queries over the flows, features and predictions of a completed detection run."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.models.pca import correlations
from wiresift.models.silhouette import cluster_silhouettes
from wiresift.operators.alignment import filter_valid_vectors
from wiresift.plans.evaluation import CORRELATED_FEATURES, align_run
from wiresift.plans.log_anomalies import LOG_CONTAMINATION
from wiresift.plans.preprocessing import reduce_matrix
from wiresift.reports import features, scores, traffic
from wiresift.sources.tables import read_table
from wiresift.storage import materialize, new_scratch_path

RUN_FEATURES = 32


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _flows_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_flows").join(
        _read_predictions(spark, data_dir), "row_id"
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, data_dir, "run_features"), RUN_FEATURES
    )


def _vectors_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_vectors(spark, data_dir).join(
        _read_predictions(spark, data_dir), "row_id"
    )


def prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row IDs missing from any of the run's three tables. An empty result means they are aligned."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("run_flows", "run_features", "run_predictions")
    ]
    return align_run(spark, *tables, new_scratch_path(spark, "alignment"))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of isolation forest scores and reconstruction errors, with their percentile thresholds."""
    return scores.score_histograms(_read_predictions(spark, data_dir))


def score_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of isolation forest scores and reconstruction errors."""
    return scores.score_pair_grid(_read_predictions(spark, data_dir))


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows each detector predicts as normal and as anomalous."""
    return scores.prediction_counts(_read_predictions(spark, data_dir))


def score_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score and reconstruction error percentiles used as thresholds."""
    return scores.exact_percentiles(_read_predictions(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the score and reconstruction error percentiles used as thresholds in a single pass."""
    return scores.estimated_percentiles(_read_predictions(spark, data_dir))


def forest_rethreshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute isolation forest predictions at 1% contamination, without retraining."""
    return scores.rethreshold(_read_predictions(spark, data_dir), LOG_CONTAMINATION)


def reconstruction_errors_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's reconstruction error and the 95th percentile threshold, numbering normal flows first."""
    return scores.errors_by_verdict(_read_predictions(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's 100 most anomalous flows for triage."""
    return scores.top_anomalies(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "run_flows")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the isolation forest, autoencoder and k-means models."""
    return scores.model_agreement(_read_predictions(spark, data_dir))


def cluster_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size and isolation forest anomaly rate."""
    return scores.cluster_anomaly_rates(_read_predictions(spark, data_dir))


def verdict_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 5,000 scored flows for scatter plots."""
    return traffic.plot_sample(_flows_with_predictions(spark, data_dir))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly flow counts, anomaly counts and anomaly rates."""
    return traffic.hourly_anomalies(_flows_with_predictions(spark, data_dir))


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent protocols for normal and for anomalous flows."""
    return traffic.protocol_distribution(_flows_with_predictions(spark, data_dir))


def port_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most frequent destination ports of normal and anomalous flows."""
    return traffic.port_distribution(_flows_with_predictions(spark, data_dir))


def top_anomalous_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten source IPs with the most anomalous flows."""
    return traffic.top_anomalous_sources(_flows_with_predictions(spark, data_dir))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration histograms for normal and anomalous flows."""
    return traffic.duration_distribution(_flows_with_predictions(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster means of the first ten features."""
    return features.cluster_profile(
        _read_predictions(spark, data_dir).join(
            _read_vectors(spark, data_dir), "row_id", "left"
        )
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each cluster."""
    clustered_vectors = _vectors_with_predictions(spark, data_dir).select(
        "row_id", "kmeans_cluster", "features"
    )
    return cluster_silhouettes(materialize(clustered_vectors), "row_id")


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the first thirty features to help identify redundant ones."""
    return correlations(_read_vectors(spark, data_dir), CORRELATED_FEATURES)


def feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of the first fifteen features between each detector's anomalous and normal flows."""
    return features.feature_contrast(_vectors_with_predictions(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the densities of the first six features for normal and anomalous flows."""
    return features.feature_densities(_vectors_with_predictions(spark, data_dir))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance and whether it is needed to reach 95%."""
    return reduce_matrix(
        spark, _read_vectors(spark, data_dir), new_scratch_path(spark, "components")
    )


def pca_cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each flow onto the first two principal components, keeping its cluster ID."""
    return features.cluster_projection(_vectors_with_predictions(spark, data_dir))
