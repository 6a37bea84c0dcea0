"""Tests for explaining a saved run by feature name."""

import numpy as np
import pandas as pd
import pytest

from tests.building import read_csv_output, read_json_output
from tests.comparing import assert_same_rows, run_reference_sql
from wiresift.models.isolation_forest import IsolationForest
from wiresift.plans.explanation import explain_run
from wiresift.plans.preprocessing import preprocess_flows
from wiresift.plans.unsupervised import train_models
from wiresift.queries import flows


@pytest.fixture
def saved(tmp_path) -> tuple[str, str]:
    pd.DataFrame({"bytes": [0, 0.5, 1, 0.5], "port": [1, 0, 0, 0]}).to_csv(
        tmp_path / "matrix.csv", index=False
    )
    predictions = {
        "isolation_forest": [-1, 1, 1, 1],
        "autoencoder": [1, 1, 1, 1],
        "kmeans_cluster": [0, 0, 1, 1],
    }
    pd.DataFrame(predictions).to_csv(tmp_path / "predictions.csv", index=False)
    return str(tmp_path / "matrix.csv"), str(tmp_path / "predictions.csv")


def test_explains_saved_forest_by_feature_name(spark, saved, tmp_path, out):
    # One tree, whose only split is on the second feature.
    nodes = [0], [1, 0, 0], [0.5, np.inf, np.inf], [1, 1, 2], [0.0, 1.0, 1.0]
    IsolationForest(tuple(map(np.array, nodes)), 4).save(
        spark, f"{tmp_path}/models/isolation_forest.npz"
    )
    expected = [
        ("bytes", 4, 0.5, 0, 0.0, 2, 1, 0.0, 2 / 3, 0, None, 0.5),
        ("port", 4, 0.25, 1, 1.0, 1, 1, 1.0, 0.0, 0, None, 0.25),
    ]
    assert_same_rows(
        explain_run(spark, *saved, out, models=f"{tmp_path}/models"), expected
    )
    assert list(read_json_output(f"{out}/leading_features.json").items()) == [
        ("port", 1),
        ("bytes", 0),
    ]
    profile = (
        read_csv_output(f"{out}/cluster_profile")
        .set_index(["kmeans_cluster", "feature"])
        .mean_value
    )
    assert profile.to_dict() == {
        (0, "bytes"): 0.25,
        (0, "port"): 0.5,
        (1, "bytes"): 0.75,
        (1, "port"): 0,
    }
    correlation = (
        read_csv_output(f"{out}/feature_correlation")
        .set_index(["feature_a", "feature_b"])
        .correlation
    )
    assert correlation["port", "bytes"] == pytest.approx(-np.sqrt(2 / 3))
    assert set(read_csv_output(f"{out}/feature_density").feature) == {"bytes"}


def test_warns_about_missing_run_artifacts(spark, saved, out, caplog):
    assert_same_rows(
        explain_run(spark, *saved, out).select("feature", "splits"),
        [("bytes", None), ("port", None)],
    )
    assert "no saved forest" in caplog.text and "no saved preprocessor" in caplog.text


def test_feature_means_match_training_query_predictions(spark, tiny_data_dir):
    actual = (
        flows.saved_run_explanation(spark, tiny_data_dir)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    feature_values = run_reference_sql("flow_preprocess", tiny_data_dir).to_pandas()
    feature_values = feature_values.merge(
        flows.unsupervised_train(spark, tiny_data_dir).toPandas()
    )
    for prefix, model in (
        ("forest", "isolation_forest"),
        ("autoencoder", "autoencoder"),
    ):
        means = feature_values.pivot_table("value", "feature", model).to_numpy()
        assert actual[
            [f"{prefix}_anomaly_mean", f"{prefix}_normal_mean"]
        ].to_numpy() == pytest.approx(means)
    assert actual.importance.sum() == pytest.approx(1) and sorted(actual.place) == list(
        range(1, len(actual) + 1)
    )


def test_every_run_step_limits_codegen_method_size(saved, out, method_limit_within):
    assert (
        method_limit_within("OutputFolder", preprocess_flows, saved[0], None, out)
        == 8000
    )
    assert method_limit_within("OutputFolder", train_models, saved[0], out) == 8000
    assert method_limit_within("OutputFolder", explain_run, *saved, out) == 8000
