"""Feature statistics for clusters and anomalies, computed from flow ``features`` joined with predictions."""

from pyspark.sql import DataFrame

from wiresift.functions.expressions import (
    array,
    literal,
    aliased_columns,
    inline_structs,
    struct,
)
from wiresift.models.pca import PrincipalComponents
from wiresift.operators.histograms import densities
from wiresift.reports.scores import FLAGS, FOREST_LABEL_CONDITIONS
from wiresift.storage import materialize

DENSITY_POINTS = 200


def cluster_profile(rows: DataFrame, features: int = 10) -> DataFrame:
    """Average the first N features per cluster. Null vectors are ignored, but their clusters are still reported."""
    means = array(f"coalesce(avg(features[{index}]), 0D)" for index in range(features))
    return (
        rows.groupBy("kmeans_cluster")
        .agg(*aliased_columns(flows="count(features)", means=means))
        .selectExpr(
            "kmeans_cluster", "flows", "posexplode(means) AS (position, mean_value)"
        )
        .selectExpr(
            "kmeans_cluster", "position + 1 AS feature_no", "flows", "mean_value"
        )
    )


def feature_contrast(rows: DataFrame, features: int = 15) -> DataFrame:
    """Compare the means of the first N features between each detector's anomalous and normal flows."""
    means = array(
        struct(
            model=literal(model),
            feature_no=str(index + 1),
            normal_mean=f"avg(if({flag}, NULL, features[{index}]))",
            anomaly_mean=f"avg(if({flag}, features[{index}], NULL))",
        )
        for model, flag in FLAGS.items()
        for index in range(features)
    )
    class_means = rows.agg(*aliased_columns(means=means)).selectExpr("inline(means)")
    return class_means.selectExpr("*", "anomaly_mean - normal_mean AS difference")


def feature_means(rows: DataFrame) -> DataFrame:
    """Compute each feature's mean overall and per detector and predicted label, for vectors of any length."""
    agg_exprs = {"flows": "count(*)", "mean_value": "round(avg(value), 12)"}
    for model, flag in zip(("forest", "autoencoder"), FLAGS.values()):
        agg_exprs |= {
            f"{model}_anomalies": f"count_if({flag})",
            f"{model}_anomaly_mean": f"round(avg(if({flag}, value, NULL)), 12)",
            f"{model}_normal_mean": f"round(avg(if({flag}, NULL, value)), 12)",
        }
    exploded = rows.selectExpr(*FLAGS, "posexplode(features) AS (position, value)")
    return exploded.groupBy(*aliased_columns(feature_no="position + 1")).agg(
        *aliased_columns(**agg_exprs)
    )


def feature_densities(rows: DataFrame, features: int = 6) -> DataFrame:
    """Estimate the density of each of the first N features, for isolation forest anomalies and for all other flows."""
    series_exprs = {
        f"{label} {index + 1}": f"if({condition}, features[{index}], NULL)"
        for label, condition in FOREST_LABEL_CONDITIONS.items()
        for index in range(features)
    }
    materialized = materialize(
        rows.selectExpr(
            "isolation_forest", f"slice(features, 1, {features}) AS features"
        )
    )
    series_keys_expr = inline_structs(
        [
            struct(
                feature_no="int(split_part(series, ' ', 2))",
                verdict="split_part(series, ' ', 1)",
            )
        ]
    )
    return densities(materialized, series_exprs, DENSITY_POINTS).selectExpr(
        series_keys_expr, "point_no", "flows", "bandwidth", "x", "density"
    )


def cluster_projection(rows: DataFrame) -> DataFrame:
    """Return each row's cluster ID and first two PCA coordinates, or no rows if the features have zero variance."""
    materialized = materialize(rows.select("row_id", "kmeans_cluster", "features"))
    pca = PrincipalComponents.fit(materialized)
    pc1_variance_ratio, pc2_variance_ratio, *_ = *pca.shares.tolist(), 0.0, 0.0
    projection_columns = aliased_columns(
        pc1="round(get(plane, 0), 6)",
        pc2="round(get(plane, 1), 6)",
        pc1_share=literal(pc1_variance_ratio),
        pc2_share=literal(pc2_variance_ratio),
    )
    projection_input = materialized.filter(literal(pc1_variance_ratio > 0))
    return projection_input.withColumn("plane", pca.coordinates(2)).select(
        "row_id", "kmeans_cluster", *projection_columns
    )
