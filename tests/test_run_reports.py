"""Test detection run reports against NumPy where SQL cannot express them, otherwise on synthetic edge cases."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.building import START_MS, make_log_rows, write_table
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)
from wiresift.models import silhouette
from wiresift.queries import alerts, runs
from wiresift.reports.traffic import plot_sample
from wiresift.schemas import DETECTOR_SCORES, PREDICTION


@pytest.fixture(scope="module")
def vectors(data_dir) -> pd.DataFrame:
    return (
        run_reference_sql("feature_cells", data_dir)
        .to_pandas()
        .pivot(index="row_id", columns="feature_no", values="x")
    )


@pytest.fixture(scope="module")
def predictions(data_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/run_predictions.parquet")
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def judged(vectors, predictions) -> tuple[np.ndarray, pd.DataFrame]:
    aligned_vectors, aligned_predictions = vectors.align(
        predictions, join="inner", axis=0
    )
    return aligned_vectors.to_numpy(), aligned_predictions


def test_explained_variance(spark, data_dir, vectors):
    variances = np.linalg.svd(vectors - vectors.mean(), compute_uv=False) ** 2
    actual = (
        runs.pca_explained_variance(spark, data_dir).toPandas().sort_values("component")
    )
    assert actual.variance_share.to_numpy() == pytest.approx(
        variances / variances.sum(), abs=1e-8
    )
    assert (
        actual.kept.tolist()
        == (actual.cumulative_share.shift(fill_value=0) < 0.95).tolist()
    )


def test_cluster_projection(spark, data_dir, judged):
    centred = judged[0] - judged[0].mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs))
        for axis in np.linalg.svd(centred, full_matrices=False).Vh[:2]
    ]
    actual = (
        runs.pca_cluster_projection(spark, data_dir).toPandas().sort_values("row_id")
    )
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
        centred @ np.transpose(axes), abs=1e-6
    )


def all_pairs_silhouettes(
    points: np.ndarray, labels: np.ndarray, power: int
) -> pd.Series:
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1) ** power
        intra_distances = distances[labels == label]
        intra_mean = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        nearest_mean = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (nearest_mean - intra_mean) / max(nearest_mean, intra_mean)
            if len(intra_distances) > 1
            else 0.0
        )
    return pd.Series(scores, index=labels)


@pytest.mark.parametrize(
    "anchors, clusters_per_pass, tolerance", [(2048, 128, 1e-3), (300, 4, 0.02)]
)
def test_silhouettes(
    spark, data_dir, judged, monkeypatch, anchors, clusters_per_pass, tolerance
):
    monkeypatch.setattr(silhouette, "ANCHORS_PER_CLUSTER", anchors)
    monkeypatch.setattr(silhouette, "CLUSTERS_PER_PASS", clusters_per_pass)
    exact = all_pairs_silhouettes(judged[0], judged[1].kmeans_cluster.to_numpy(), 1)
    expected = [
        (cluster, len(scores), scores.mean(), exact.mean())
        for cluster, scores in exact.groupby(level=0)
    ]
    assert_same_rows(runs.cluster_silhouette(spark, data_dir), expected, tolerance)


def test_squared_silhouette_matches_pairwise_reference():
    points = np.random.default_rng(4).random((60, 3))
    labels = np.array([9] + [0] * 29 + [4] * 30)
    assert silhouette.squared_silhouette(points, labels) == pytest.approx(
        all_pairs_silhouettes(points, labels, 2).mean()
    )


def test_feature_density_matches_gaussian_kde(spark, data_dir, judged):
    curves = (
        runs.feature_density(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby(["feature_no", "verdict"])
    )
    assert len(curves) == 12
    for (feature_no, verdict), curve in curves:
        values = judged[0][
            (judged[1].isolation_forest == -1) == (verdict == "anomaly"), feature_no - 1
        ]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert np.abs(curve.density.to_numpy() - exact).max() < 0.002 * exact.max()


def test_approximate_percentiles_are_within_rank_error_bound(
    spark, data_dir, predictions
):
    for row in runs.score_quantiles_approx(spark, data_dir).collect():
        values = predictions[DETECTOR_SCORES[row.model]]
        values = np.sort(values[np.isfinite(values)])
        assert row.value_count == len(values)
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_calibration_matches_pool_adjacent_violators(spark, data_dir, setting):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual_df = alerts.score_calibration(spark, data_dir)
    points = (
        run_reference_sql("scored_alert_flows", data_dir)
        .to_pandas()
        .groupby("score")
        .has_alert.agg(["size", "sum"])
    )
    pools = []
    for size, positives in points.to_numpy():
        pools.append(np.array([size, positives, 1]))
        while (
            len(pools) > 1 and pools[-2][1] / pools[-2][0] > pools[-1][1] / pools[-1][0]
        ):
            pools.append(pools.pop() + pools.pop())
    fitted = [
        positives / size for size, positives, count in pools for _ in range(count)
    ]
    assert_same_rows(
        actual_df,
        [(n + 1, *point, fitted[n]) for n, point in enumerate(points.itertuples())],
    )


def test_plot_sample_has_fixed_size_and_preserves_values(spark, data_dir):
    population_df = runs.verdict_plot_sample(spark, data_dir).drop("draw_no")
    assert_same_rows(
        population_df,
        run_reference_sql("judged_flows", data_dir).select(population_df.columns),
    )
    sample_df = plot_sample(population_df, 400)
    assert [row.draw_no for row in sample_df.orderBy("row_id").collect()] == list(
        range(1, 401)
    )
    assert sample_df.drop("draw_no").exceptAll(population_df).isEmpty()


@pytest.fixture(scope="module")
def flat_run(spark, tmp_path_factory) -> str:
    """Write a run with no variation and return its directory.

    The run has one cluster, one predicted label, one distinct finite score, no finite reconstruction errors,
    constant features, invalid timestamps and no alerts.
    """
    run_dir = tmp_path_factory.mktemp("flat")
    scores = [
        (-0.4, math.nan),
        (-0.4, math.inf),
        (math.nan, math.nan),
        (-math.inf, math.nan),
    ]
    prediction_rows = [
        dict(zip(PREDICTION, (1, score, 3, 1, error)), row_id=n)
        for n, (score, error) in enumerate(scores)
    ]
    time_ranges = [(-1, -1), (START_MS, START_MS - 5), (None, 1), (10**15, None)]
    features = [[0.1] * 32, [0.1] * 32, [0.1] * 31 + [None], [math.inf] * 32, [0.2]]
    write_table(run_dir / "run_predictions.parquet", "run_predictions", prediction_rows)
    write_table(
        run_dir / "run_flows.parquet",
        "run_flows",
        [
            {"row_id": n, "first_seen": start, "last_seen": end}
            for n, (start, end) in enumerate(time_ranges)
        ],
    )
    write_table(
        run_dir / "run_features.parquet",
        "run_features",
        [{"row_id": n, "features": row} for n, row in enumerate(features)],
    )
    write_table(run_dir / "sensor_log.parquet", "sensor_log", make_log_rows([{}]))
    return str(run_dir)


@pytest.mark.parametrize(
    "query",
    [
        runs.score_histograms,
        runs.score_pair_grid,
        runs.forest_rethreshold,
        runs.top_anomalies,
        runs.model_agreement,
        runs.hourly_anomalies,
        runs.duration_distribution,
        runs.cluster_profile,
        runs.feature_correlation,
        runs.feature_contrast,
        alerts.alert_roc_pr_curves,
        alerts.alert_class_report,
        alerts.model_evaluation_report,
        alerts.anomalous_flow_export,
    ],
)
def test_reports_match_reference_sql_on_zero_variance_run(spark, flat_run, query):
    assert_matches_reference_sql(query(spark, flat_run), query.__name__, flat_run)


def test_pca_density_silhouette_and_calibration_handle_zero_variance_run(
    spark, flat_run
):
    for query in (
        runs.pca_explained_variance,
        runs.pca_cluster_projection,
        runs.feature_density,
    ):
        assert query(spark, flat_run).collect() == []
    assert_same_rows(runs.cluster_silhouette(spark, flat_run), [(3, 2, None, None)])
    assert_same_rows(alerts.score_calibration(spark, flat_run), [(1, 0.4, 2, 0, 0.0)])
