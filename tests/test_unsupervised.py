"""Tests comparing the unsupervised models with single-machine reference implementations."""

import json
import math
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.building import read_json_output
from tests.comparing import (
    assert_gradient_matches_numerical,
    assert_same_rows,
    run_reference_sql,
)
from wiresift.errors import InputError
from wiresift.models import autoencoder, isolation_forest, search
from wiresift.models.autoencoder import (
    Autoencoder,
    AutoencoderSettings,
    reconstruction_gradient,
)
from wiresift.models.isolation_forest import IsolationForest
from wiresift.models.kmeans import KMeans, fit_clusterings
from wiresift.models.matrix import Matrix
from wiresift.models.silhouette import squared_silhouettes
from wiresift.models.unsupervised import TrainingSettings, UnsupervisedModels
from wiresift.plans import single_models
from wiresift.plans.unsupervised import (
    read_tuned_parameters,
    train_models,
    tune_and_train,
)
from wiresift.queries import flows, logs


def make_matrix(spark, points: np.ndarray, partitions: int = 3) -> Matrix:
    arrow_table = pa.table(
        {"record_id": np.arange(len(points)), "features": list(points)}
    )
    return Matrix.of(
        spark.createDataFrame(arrow_table).repartition(partitions), "record_id"
    )


def collect_column(matrix: Matrix, column) -> np.ndarray:
    return (
        matrix.frame.withColumn("value", column)
        .toPandas()
        .sort_values("record_id")
        .value.to_numpy()
    )


@pytest.fixture(scope="module")
def points(data_dir) -> np.ndarray:
    cells = run_reference_sql("flow_preprocess", data_dir).to_pandas()
    return cells.pivot(index="record_id", columns="feature", values="value").to_numpy()


@pytest.fixture(scope="module")
def matrix(spark, points) -> Matrix:
    return make_matrix(spark, points)


def recursive_forest_scores(
    points: np.ndarray, num_trees: int = 200, splits: Counter | None = None
) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))
    splits = Counter() if splits is None else splits

    def average_path_length(num_rows: int) -> float:
        return (
            2 * sum(1 / n for n in range(1, num_rows)) - 2 * (num_rows - 1) / num_rows
        )

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        candidate_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= math.log2(sample_size) or not len(candidate_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(candidate_features)
        splits[feature] += 1
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            split_node(
                sample[op(sample[:, feature], threshold)],
                indices[op(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        split_node(
            points[rng.choice(len(points), sample_size, replace=False)],
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_lengths / num_trees / average_path_length(sample_size)))


def test_forest_matches_reference_regardless_of_partitioning(spark, points, matrix):
    scores = collect_column(matrix, IsolationForest.fit(matrix).score(spark))
    assert np.abs(scores - recursive_forest_scores(points)).mean() < 0.015
    repartitioned = make_matrix(spark, points, partitions=7)
    assert (
        collect_column(repartitioned, IsolationForest.fit(repartitioned).score(spark))
        == scores
    ).all()


def test_forest_ranks_injected_outliers_first(spark):
    points = np.random.default_rng(1).normal(size=(20_000, 4))
    points[:5] += 9
    matrix = make_matrix(spark, points)
    forest = IsolationForest.fit(matrix, trees=21, tree_rows=3000, feature_share=0.5)
    assert len(forest.nodes[0]) == 21
    assert set(collect_column(matrix, forest.score(spark)).argsort()[:5]) == set(
        range(5)
    )


@pytest.mark.parametrize("rows", [1, 2, 300])
def test_identical_rows_are_not_anomalous(spark, rows):
    matrix = make_matrix(spark, np.ones((rows, 3)))
    assert (
        collect_column(matrix, IsolationForest.fit(matrix).score(spark)) == -0.5
    ).all()
    assert not collect_column(matrix, KMeans.fit(matrix, 4).squared_distance()).any()
    assert (
        search.select_k(matrix, 2, 3).chosen
        == len(search.fit_best_clustering(matrix, 2, 3).centres)
        == 2
    )


def test_fit_rejects_empty_matrix(spark):
    with pytest.raises(InputError, match="nothing to fit"):
        IsolationForest.fit(
            Matrix.of(
                spark.createDataFrame([], "id long, features array<double>"), "id"
            )
        )


@pytest.mark.parametrize(
    "query, features, flag",
    [
        (logs.log_anomaly_run, "log_flow_features", "is_anomaly == 1"),
        (logs.log_volume_anomalies, "log_flow_events", "anomaly == -1"),
    ],
)
def test_log_flow_scores_match_reference_forest(spark, data_dir, query, features, flag):
    actual = query(spark, data_dir).toPandas().sort_values("line_id")
    inputs = (
        run_reference_sql(features, data_dir)
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )
    inputs = (
        inputs.filter(regex="_to(server|client)")
        if features == "log_flow_events"
        else inputs
    )
    assert (
        np.abs(
            actual.anomaly_score.to_numpy()
            - recursive_forest_scores(inputs.to_numpy(float))
        ).mean()
        < 0.015
    )
    assert (
        actual.eval(flag)
        == (actual.anomaly_score < actual.anomaly_score.quantile(0.01))
    ).all()


def test_event_scores_match_reference_forest_on_principal_components(spark, data_dir):
    cells = run_reference_sql("event_encode", data_dir).to_pandas()
    encoded = (
        cells.pivot(index="line_id", columns="feature", values="value")
        .fillna(0)
        .to_numpy()
    )
    _, singular_values, axes = np.linalg.svd(
        encoded - encoded.mean(axis=0), full_matrices=False
    )
    num_components = (
        int((np.cumsum(singular_values**2) < 0.95 * np.sum(singular_values**2)).sum())
        + 1
    )
    actual = logs.event_outlier_scan(spark, data_dir).toPandas().sort_values("line_id")
    expected = 0.5 + recursive_forest_scores(
        (encoded @ axes[:num_components].T).round(8)
    )
    assert set(actual.components) == {num_components}
    assert np.abs(actual.anomaly_score.to_numpy() - expected).mean() < 0.02
    assert actual.sort_values(["anomaly_score", "line_id"]).top_place.fillna(
        0
    ).tolist()[:16] == [*range(1, 16), 0]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def test_kmeans_converges_on_full_dataset(points, matrix):
    model = KMeans.fit(matrix, 10)
    labels = collect_column(matrix, model.cluster())
    distances = collect_column(matrix, model.squared_distance())
    assert distances == pytest.approx(
        _squared_distances(points, model.centres).min(axis=1)
    )
    assert (
        np.abs(
            pd.DataFrame(points).groupby(labels).mean().to_numpy() - model.centres
        ).max()
        < 0.01
    )
    costs = []
    for seed in range(10):
        centres = np.random.default_rng(seed).choice(points, 10, replace=False)
        for _ in range(30):
            centres = (
                pd.DataFrame(points)
                .groupby(_squared_distances(points, centres).argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(_squared_distances(points, centres).min(axis=1).sum())
    assert distances.sum() < 1.1 * min(costs)


def pairwise_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    distances = _squared_distances(points, points)
    np.fill_diagonal(distances, np.nan)
    mean_distances = pd.DataFrame(distances).groupby(labels).mean()
    same_cluster = mean_distances.index.to_numpy()[:, None] == labels
    intra_cluster = mean_distances.where(same_cluster).min()
    inter_cluster = mean_distances.mask(same_cluster).min()
    return (
        (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster)
    ).mean()


def test_selects_true_cluster_count(spark, out):
    blobs = np.random.default_rng(2).normal(size=(400, 4)) + 12 * np.tile(
        np.eye(4), (100, 1)
    )
    assert search.select_k(make_matrix(spark, blobs)).chosen == 4
    assert len(search.fit_best_clustering(make_matrix(spark, blobs)).centres) == 4
    selected = (
        single_models.choose_cluster_count(spark, make_matrix(spark, blobs), out, 3, 5)
        .where("chosen")
        .first()
    )
    labels = np.tile(np.arange(4), 100)
    assert selected.k == len(KMeans.load(spark, f"{out}/kmeans.npz").centres) == 4
    assert selected.inertia == pytest.approx(
        100 * pd.DataFrame(blobs).groupby(labels).var(ddof=0).to_numpy().sum()
    )
    assert selected.silhouette == pytest.approx(pairwise_silhouette(blobs, labels))


def test_kmeans_recovers_small_well_separated_clusters(spark, out):
    rng = np.random.default_rng(4)
    labels = rng.permutation(np.repeat(np.arange(10), [33_330] * 6 + [5] * 4))
    blobs = rng.random((10, 8))[labels] + rng.normal(0, 0.003, (200_000, 8))
    actual = (
        single_models.cluster_flows(spark, make_matrix(spark, blobs), out)
        .toPandas()
        .sort_values("record_id")
    )
    assert (
        len(set(zip(labels, actual.kmeans_cluster)))
        == actual.kmeans_cluster.nunique()
        == 10
    )
    optimal_inertia = (
        (blobs - pd.DataFrame(blobs).groupby(labels).transform("mean").to_numpy()) ** 2
    ).sum()
    assert actual.squared_distance.sum() == pytest.approx(optimal_inertia, rel=0.01)


def test_silhouettes_match_pairwise_reference(spark):
    random_points = np.random.default_rng(5).random((300, 3))
    matrix = make_matrix(spark, random_points)
    clusterings = fit_clusterings(matrix, [2, 7])
    assignments = [
        _squared_distances(random_points, clustering.centres).argmin(axis=1)
        for clustering in clusterings
    ]
    expected = [pairwise_silhouette(random_points, labels) for labels in assignments]
    assert squared_silhouettes(matrix, clusterings) == pytest.approx(expected)


def test_autoencoder_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    widths = AutoencoderSettings().widths(16)
    assert widths == (16, 8, 4, 2, 4, 8, 16)
    weights = rng.normal(0.2, 0.5, sum((a + 1) * b for a, b in zip(widths, widths[1:])))
    assert_gradient_matches_numerical(
        partial(reconstruction_gradient, widths, 0.2), weights, [rng.random((30, 16))]
    )


def test_loss_plateau_halves_learning_rate_then_stops_early(matrix, monkeypatch):
    monkeypatch.setattr(
        autoencoder,
        "reconstruction_gradient",
        lambda widths, dropout, weights, *_: (1.0, 0 * weights),
    )
    assert Autoencoder.fit(matrix).history[:, 1].tolist() == [0.001] * 7 + [0.0005] * 4


def test_autoencoder_learns_across_shards(points, matrix):
    model = Autoencoder.fit(
        matrix, AutoencoderSettings(learning_rate=0.01, batch_size=32, epochs=8)
    )
    assert (
        collect_column(matrix, model.reconstruction_error()).mean()
        < 0.7 * points.var(axis=0).mean()
    )


def test_saved_models_reproduce_predictions_regardless_of_batch_size(
    spark, points, matrix, setting, out
):
    predictions_df = train_models(
        spark, matrix, out, contamination=0.2, k_max=4, epochs=3
    )
    actual = predictions_df.toPandas()
    errors = actual.autoencoder_reconstruction_error
    scores = actual.isolation_forest_score
    assert ((actual.isolation_forest == -1) == (scores < scores.quantile(0.2))).all()
    assert ((actual.autoencoder == -1) == (errors > errors.quantile(0.95))).all()
    assert (
        read_json_output(f"{out}/training.json")["k"] == actual.kmeans_cluster.nunique()
    )
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_same_rows(
            UnsupervisedModels.load(spark, f"{out}/models").predict(matrix.frame),
            predictions_df,
            tolerance=0,
        )
    retrained_df = train_models(
        spark,
        make_matrix(spark, points, 5),
        f"{out}/again",
        contamination=0.2,
        k_max=4,
        epochs=3,
    )
    assert_same_rows(retrained_df, predictions_df, tolerance=0)


@pytest.mark.parametrize(
    "query, bounds",
    [
        (
            flows.forest_search,
            {
                "n_estimators": (50, 500),
                "max_features": (0.5, 1),
                "silhouette": (-1, 1),
            },
        ),
        (
            flows.kmeans_search,
            {
                "n_clusters": (2, 20),
                "n_init": (5, 20),
                "max_iter": (100, 500),
                "silhouette": (0, 1),
            },
        ),
        (
            flows.autoencoder_search,
            {
                "hidden1": (16, 999),
                "learning_rate": (1e-4, 1e-2),
                "dropout": (0, 0.3),
                "loss": (0, 1),
            },
        ),
    ],
)
def test_hyperparameter_search_runs_twenty_distinct_trials(
    spark, tiny_data_dir, query, bounds
):
    trials = query(spark, tiny_data_dir).toPandas().set_index("trial").sort_index()
    assert trials.index.tolist() == list(range(1, 21))
    assert not trials.iloc[:, 1:-2].duplicated().any()
    assert all(trials[name].between(*limits).all() for name, limits in bounds.items())
    assert trials.index[trials.best].tolist() == [
        trials.loss.idxmin() if "loss" in bounds else trials.silhouette.idxmax()
    ]


def test_training_uses_tuned_hyperparameters(spark, matrix, out):
    summary_df = tune_and_train(
        spark, matrix, out, trials=1, k_min=3, k_max=3, skip=["isolation_forest"]
    )
    rows = {row.model: row for row in summary_df.collect()}
    models = UnsupervisedModels.load(spark, f"{out}/models")
    assert [(row.trials, row.flows) for row in rows.values()] == [
        (0, matrix.rows),
        (1, matrix.rows),
        (1, matrix.rows),
    ]
    assert len(models.models["isolation_forest"].nodes[0]) == 200
    assert len(models.models["kmeans"].centres) == 3
    assert (
        models.models["autoencoder"].widths[1]
        == json.loads(rows["autoencoder"].best_params)["hidden1"]
    )


def test_failed_or_unreadable_search_results_fall_back_to_defaults(
    spark, matrix, tmp_path
):
    with pytest.raises(TimeoutError):
        search.search_kmeans(matrix, time_limit=0).summary()
    for content in (
        "{torn",
        "[]",
        '{"kmeans": {"status": "failed"}}',
        '{"kmeans": {"training_params": {"k": 1}}}',
    ):
        (tmp_path / "summary.json").write_text(content)
        assert read_tuned_parameters(spark, str(tmp_path / "summary.json")) == {}
    assert read_tuned_parameters(spark, str(tmp_path / "absent.json")) == {}


def test_feature_importances_sum_to_one_and_are_ranked(spark, data_dir, points):
    actual = (
        flows.forest_feature_importance(spark, data_dir).toPandas().sort_values("place")
    )
    assert len(actual) == points.shape[1]
    assert actual.importance.sum() == pytest.approx(1)
    assert actual.splits.is_monotonic_decreasing and actual.splits.sum() <= 200 * 255
    split_counts = Counter()
    recursive_forest_scores(points, splits=split_counts)
    expected = [
        split_counts[feature] / split_counts.total() for feature in range(len(actual))
    ]
    assert actual.sort_values("feature").importance.tolist() == pytest.approx(
        expected, abs=0.008
    )
    assert actual.splits.sum() == pytest.approx(split_counts.total(), rel=0.1)


def test_forest_trial_scores_match_silhouette_of_known_split(spark):
    rng = np.random.default_rng(6)
    # The first 120 rows are random and the rest are identical, so the split at the median is known.
    samples = np.vstack([1 + rng.random((120, 4)), np.zeros((130, 4))])
    result = search.search_forest(make_matrix(spark, samples), trials=5)
    assert result.scores == pytest.approx(
        [pairwise_silhouette(samples, np.arange(250) < 120)] * 5
    )


def test_tuned_forest_uses_subsample_size_from_search(spark, matrix):
    trial = {"n_estimators": 50, "max_samples": "0.9", "max_features": 1.0}
    tuned = {
        "isolation_forest": search.SearchResult(
            700, [trial], "silhouette", [0.5]
        ).summary()["training_params"]
    }
    models, _ = UnsupervisedModels.fit(
        matrix, TrainingSettings(tuned=tuned), list(tuned)
    )
    assert models.models["isolation_forest"].tree_rows == 630
    assert models.parameters["tuned"]["isolation_forest"] == trial | {"tree_rows": 630}


@pytest.mark.parametrize("rows, shared", [(10**12, 0), (4000, 250), (1000, 1000)])
def test_tree_sample_overlap_matches_sampling_from_full_dataset(rows, shared):
    first, second = map(
        set,
        isolation_forest.sample_pool_indices(
            rows, 2000, 2, 1000, np.random.default_rng(0)
        ),
    )
    assert len(first) == len(second) == 1000 and len(first & second) == pytest.approx(
        shared, rel=0.15
    )


def test_forest_samples_full_matrix_and_enforces_size_limit(spark, monkeypatch):
    monkeypatch.setattr(isolation_forest, "GROVE_BYTES", 100)
    matrix = make_matrix(spark, np.arange(100_000.0)[:, None])
    forest = IsolationForest.fit(matrix, trees=61, tree_rows=2)
    root_thresholds = forest.nodes[2][forest.nodes[0]]
    assert (
        len(set(root_thresholds)) == 61
        and root_thresholds.min() < 20_000
        and root_thresholds.max() > 80_000
    )
    with pytest.raises(InputError, match="too large"):
        IsolationForest.fit(matrix, trees=1000, tree_rows=90_000)


def test_rejects_sample_exceeding_size_limit(matrix, monkeypatch):
    monkeypatch.setattr("wiresift.models.matrix.MAX_SAMPLE_BYTES", 1000)
    with pytest.raises(InputError, match="too many to share"):
        matrix.sample(500)


def test_autoencoder_job_beats_mean_baseline_on_ten_thousand_rows(spark, points, out):
    history = single_models.train_autoencoder(
        spark, make_matrix(spark, np.tile(points, (7, 1))), out
    ).collect()
    errors = pd.read_parquet(f"{out}/errors").autoencoder_reconstruction_error
    assert len(errors) == history[-1].flows >= 10_000
    assert history[-1].loss < min(history[0].loss, points.var(axis=0).mean())
    thresholds = read_json_output(f"{out}/models/models.json")["thresholds"]
    assert thresholds == {"autoencoder": pytest.approx(errors.quantile(0.95))}
