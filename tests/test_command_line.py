"""End-to-end tests that run jobs on raw files through their user-facing entry points."""

import shlex
from pathlib import Path

import pandas as pd
import pytest

from tests.building import (
    read_table_rows,
    write_files,
    read_csv_output,
    read_json_output,
)
from tests.comparing import assert_same_rows, collect_rows
from wiresift.cli import JOBS, build_parser, main
from wiresift.operators.log_flows import with_flow_features
from wiresift.plans import capture_run, unsupervised
from wiresift.plans.log_anomalies import ScaledForest
from wiresift.schemas import FLOW
from wiresift.sources.sensor_log import flow_events, read_log
from wiresift.sources.tables import read_table

SMALL_ENSEMBLE_ARGS = "--forest-trees 5 --boosted-trees 2 --type-trees 5"


def run(command: str) -> None:
    assert main(shlex.split(command)) == 0


@pytest.fixture(scope="module")
def files(spark, data_dir, tmp_path_factory) -> Path:
    """Recreate the raw sensor log, capture and labelled dataset files from the stored tables."""
    input_dir = tmp_path_factory.mktemp("files")
    lines = sorted(
        read_table_rows(data_dir, "sensor_log"), key=lambda line: line["line_id"]
    )
    fetches = sorted(
        read_table_rows(data_dir, "capture_files"), key=lambda fetch: fetch["fetch_id"]
    )
    write_files(
        input_dir, {"events.json": "\n".join(line["line_text"] for line in lines)}
    )
    write_files(
        input_dir,
        {
            f"{fetch['origin']}/{fetch['file_path']}": fetch["file_bytes"]
            for fetch in fetches
        },
    )
    write_files(
        input_dir / "sets",
        {
            file["file_path"]: file["file_bytes"]
            for file in read_table_rows(data_dir, "labelled_files")
        },
    )
    return input_dir


def test_every_job_prints_help(capsys):
    for arguments in [[], *([job.__name__.replace("_", "-")] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([*arguments, "--help"])
        assert "usage: wiresift" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job, message", [("score-log-flows", "no flow event"), ("scan-events", "no event")]
)
def test_invalid_or_missing_log_exits_with_error(
    spark, tmp_path, out, capsys, job, message
):
    assert (
        main(
            [
                job,
                "--log",
                write_files(tmp_path / "in", {"events.json": "\n[]\n"}),
                "--output-dir",
                out,
            ]
        )
        == 1
    )
    assert message in capsys.readouterr().err
    assert main([job, "--log", f"{tmp_path}/absent", "--output-dir", out]) == 1


def test_score_log_flows_writes_flows_summary_and_reusable_model(spark, files, out):
    run(
        f"score-log-flows --log {files}/events.json --output-dir {out} --trees 20 --max-flows 300"
    )
    assert read_json_output(f"{out}/summary.json")["flows_loaded"] == 300
    run(
        f"score-log-flows --log {files}/events.json --output-dir {out} --trees 20 --contamination 0.05"
    )
    flows = read_csv_output(f"{out}/flows_with_anomalies")
    summary = read_json_output(f"{out}/summary.json")
    assert (
        summary["flows_loaded"]
        == len(flows)
        == read_csv_output(f"{out}/anomalies_by_alert").flows.sum()
    )
    assert summary["anomalous_flows"] == pytest.approx(0.05 * len(flows), abs=3)
    assert summary["precision_proxy"] == pytest.approx(
        flows.query("is_anomaly == 1").has_alert.mean()
    )
    assert (
        read_csv_output(f"{out}/histograms").groupby("series").flows.sum().tolist()
        == [len(flows)] * 2
    )
    rescored_df = ScaledForest.load(spark, f"{out}/model").score(
        with_flow_features(flow_events(read_log(spark, f"{files}/events.json")))
    )
    assert_same_rows(
        rescored_df.select("line_id", "anomaly_score"),
        flows[["line_id", "anomaly_score"]].itertuples(False),
    )


def test_tabulate_log_row_counts_match_ingest_stats(spark, files, out):
    run(f"tabulate-log --log {files}/events.json --output-dir {out}")
    totals = read_csv_output(f"{out}/ingest_stats").set_index("log_file").loc["ALL"]
    for table_name in ("flows", "alerts"):
        assert spark.read.parquet(f"{out}/{table_name}").count() == totals[table_name]


def test_downstream_jobs_read_upstream_outputs(spark, files, out):
    run(
        f"extract-flows --attack {files}/attack --benign {files}/benign --output-dir {out} --max-flows 60"
    )
    assert list(read_csv_output(f"{out}/attack_flows").columns) == list(FLOW)
    assert read_json_output(f"{out}/flows.json") == {
        "attack_flows": 60,
        "benign_flows": 60,
        "total_flows": 120,
    }
    run(
        f"preprocess-flows --attack {out}/attack_flows --benign {out}/benign_flows --output-dir {out}"
    )
    run(f"train-models --matrix {out}/matrix --output-dir {out} --epochs 2 --k-max 3")
    common_args = f"--predictions {out}/predictions --flows {out}/identity --log {files}/events.json"
    run(f"evaluate-run {common_args} --output-dir {out}")
    run(f"export-anomalies {common_args} --output-dir {out}")
    run(
        f"write-chart-tables {common_args} --features {out}/matrix --output-dir {out}/charts"
    )
    report = read_json_output(f"{out}/evaluation.json")
    exported = read_csv_output(f"{out}/anomalous_flows/model=isolation_forest")
    assert report["total_flows"] == sum(report["cluster_sizes"].values()) == 120
    assert report["flows_with_alerts"] > 0 and report["predictions_without_flow"] == 0
    assert (report["forest_anomalies"], report["forest_alerted"]) == (
        len(exported),
        exported.has_alert.sum(),
    )
    assert read_csv_output(f"{out}/charts/hourly_anomalies").flows.sum() == 120


def test_tables_without_join_keys_are_joined_by_row_position(
    spark, data_dir, tmp_path, out, caplog
):
    predictions = pd.read_parquet(f"{data_dir}/run_predictions.parquet").drop(
        columns="row_id"
    )
    predictions.assign(kmeans_cluster=0).to_csv(
        tmp_path / "predictions.csv", index=False
    )
    pd.DataFrame({"packets": range(len(predictions) + 2)}).to_csv(
        tmp_path / "flows.csv", index=False
    )
    run(f"evaluate-run --predictions {tmp_path}/predictions.csv --output-dir {out}")
    assert (
        read_json_output(f"{out}/evaluation.json")["forest_anomalies"]
        == (predictions.isolation_forest == -1).sum()
    )
    common_args = f"--predictions {tmp_path}/predictions.csv --flows {tmp_path}/flows.csv --output-dir {out}"
    run(f"evaluate-run {common_args}")
    assert "'flows_without_prediction': 2" in caplog.text
    run(f"export-anomalies {common_args}")
    exported = read_csv_output(f"{out}/anomalous_flows/model=autoencoder")
    assert (
        sorted(exported.packets)
        == predictions.index[predictions.autoencoder == -1].tolist()
    )
    assert not Path(out, "anomalous_flows/model=kmeans").exists()


def _fail(*arguments, **options):
    raise RuntimeError("this stage must not succeed")


def test_resumed_capture_run_matches_uninterrupted_run(
    spark, files, tmp_path, monkeypatch
):
    def run_analysis(output_subdir: str, **options):
        paths = f"{files}/attack", f"{files}/benign", str(tmp_path / output_subdir)
        return capture_run.run_capture_analysis(
            spark, *paths, sample_rate=0.5, epochs=2, k_max=3, **options
        )

    log_path = f"{files}/events.json"
    baseline_rows = collect_rows(run_analysis("unbroken", log=log_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(unsupervised, "train_models", _fail)
        run_analysis("resumed", log=log_path)
    monkeypatch.setattr(capture_run, "extract_flows", _fail)
    monkeypatch.setattr(capture_run, "preprocess_flows", _fail)
    assert_same_rows(run_analysis("resumed", log=log_path), baseline_rows, tolerance=0)
    assert (
        len(baseline_rows)
        == read_json_output(tmp_path / "resumed/flows/flows.json")["total_flows"]
    )
    without_log_df = run_analysis(
        "resumed",
        search=True,
        time_limit=0,
        skip=["extract"],
        skip_search=["autoencoder"],
    )
    assert (
        without_log_df.count() == len(baseline_rows)
        and "alert_count" not in without_log_df.columns
    )
    search_summary = read_json_output(tmp_path / "resumed/training/search_summary.json")
    assert (
        search_summary["kmeans"]["status"],
        search_summary["autoencoder"]["status"],
    ) == ("failed", "skipped")


def test_detector_trains_on_csv_datasets(spark, files, out):
    run(
        f"train-two-stage --labelled {files}/sets --output-dir {out} {SMALL_ENSEMBLE_ARGS}"
    )
    run(
        f"predict-two-stage --model-dir {out}/model --flows {files}/sets --output-dir {out} --attack-threshold 0"
    )
    assert "idle_mean" in read_json_output(f"{out}/model/config.json")["features"]
    assert {
        row.is_attack for row in spark.read.parquet(f"{out}/verdicts").collect()
    } == {1}


def test_detector_falls_back_to_extracted_flows(spark, files, out):
    for origin in ("attack", "benign"):
        run(
            f"extract-extended-flows --packets {files}/{origin} --output-dir {out}/{origin} --label {origin}"
        )
    fallback_args = (
        f"--attack {out}/attack/extended_flows --benign {out}/benign/extended_flows"
    )
    run(
        f"train-two-stage --labelled {files}/absent {fallback_args} --output-dir {out} {SMALL_ENSEMBLE_ARGS}"
    )
    assert read_csv_output(f"{out}/reports/curves").auc[0] > 0.8
