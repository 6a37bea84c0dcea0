"""Tests that streaming jobs match the batch jobs across multiple micro-batches and restarts.

All traffic and log lines, including truncated ones, are synthetic.
"""

import json
import os
import random
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import (
    START_MS,
    make_alert,
    make_flow,
    write_files,
    write_table,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.events import recorded
from wiresift.models.matrix import Matrix
from wiresift.models.preprocessor import FlowPreprocessor, deduplicate_records
from wiresift.models.unsupervised import TrainingSettings, UnsupervisedModels
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.sensor_log import ALERT_FIELDS, FLOW_FIELDS
from wiresift.sources.tables import read_table
from wiresift.streaming import correlation, hourly, log_ingest, payloads, scoring


def run_and_drop_last_commit(start_query: Callable, output_dir: str) -> None:
    """Run a stream to completion, then delete its last commit to simulate a failure just before committing."""
    start_query().awaitTermination()
    commits_dir = Path(output_dir, "progress/commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_log_files_are_ingested_exactly_once_into_target_tables(spark, tmp_path, out):
    flow = json.dumps(
        {"event_type": "flow", "flow_id": 4, "timestamp": "2025-03-04T01:00:00+02:00"}
    )
    alert = (
        '{"event_type": "dns", "alert": {"signature": "probe"}, "event_type": "alert"}'
    )
    for i, text in enumerate([f"{flow}\n\n{{torn\n", f"{alert}\n{flow}\n{{}}"]):
        input_dir = write_files(tmp_path / "in", {f"events.json.{i}": text})
        run_and_drop_last_commit(
            lambda: log_ingest.stream_log(spark, input_dir, out), out
        )
    ingested_rows = (
        log_ingest.read_ingested_lines(spark, out).orderBy("line_id").collect()
    )
    assert [row.target for row in ingested_rows] == [
        "flows",
        "quarantine",
        "alerts",
        "flows",
        "other",
    ]
    assert (ingested_rows[0].flow_id, ingested_rows[0].event_date) == (
        4,
        date(2025, 3, 3),
    )
    assert spark.read.parquet(f"{out}/quarantine").first().line_text == "{torn"
    assert set(FLOW_FIELDS) <= set(spark.read.parquet(f"{out}/flows").columns)
    assert set(ALERT_FIELDS) <= set(spark.read.parquet(f"{out}/alerts").columns)


def test_hourly_counts_include_late_arriving_flows(spark, data_dir, tmp_path, out):
    flows = pq.read_table(f"{data_dir}/run_flows.parquet").to_pylist()
    predictions_path = f"{data_dir}/run_predictions.parquet"
    for part in range(3):
        write_table(tmp_path / f"in/{part}.parquet", "run_flows", flows[part::3])
        run_and_drop_last_commit(
            lambda: hourly.stream_hourly_counts(
                spark, str(tmp_path / "in"), predictions_path, out
            ),
            out,
        )
    assert_matches_reference_sql(
        hourly.current_hourly_counts(spark, out), "hourly_anomalies", data_dir
    )


def test_stream_scores_deduplicates_late_records_and_matches_batch(
    spark, data_dir, tmp_path, out
):
    flows_df = read_table(spark, data_dir, "flow_records")
    benign_df = deduplicate_records(flows_df.filter("origin = 'benign'"))
    preprocessor = FlowPreprocessor.fit(benign_df)
    matrix = Matrix.of(preprocessor.transform(benign_df), "record_id")
    models, _ = UnsupervisedModels.fit(matrix, TrainingSettings(epochs=2, k_max=2))
    model_paths = str(tmp_path / "preprocessor.json"), str(tmp_path / "models")
    preprocessor.save(spark, model_paths[0])
    models.save(spark, model_paths[1])
    for batch_df in (flows_df.filter("record_id % 2 = 0"), flows_df):
        batch_df.write.mode("append").parquet(str(tmp_path / "in"))
        run_and_drop_last_commit(
            lambda: scoring.stream_scores(
                spark, str(tmp_path / "in"), *model_paths, out
            ),
            out,
        )
    expected_df = models.predict(
        preprocessor.transform(
            deduplicate_records(flows_df), keep=("record_id", "origin")
        )
    )
    assert_same_rows(spark.read.parquet(f"{out}/scores"), expected_df, tolerance=0)
    assert scoring.ROCKSDB_PROVIDER in Path(out, "progress/offsets/0").read_text()
    assert spark.conf.get(scoring.STATE_STORE_PROVIDER_CONF, None) is None


def test_compaction_preserves_rows_and_reduces_file_count(spark, out):
    append_table, keyed_table = (
        BatchTable(spark, f"{out}/{name}", "key bigint, value bigint")
        for name in ("all", "keyed")
    )
    for batch_id in range(17):
        for table, key in ((append_table, None), (keyed_table, "key")):
            table.write(
                spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                    "id % 3 AS key", "id AS value"
                ),
                batch_id,
            )
            table.compact(batch_id, key)
    Path(out, "keyed/_merged/8-15/_SUCCESS").unlink()
    assert len(append_table.read().inputFiles()) == 3
    assert_same_rows(append_table.read(before=12).select("value"), zip(range(12)))
    assert_same_rows(keyed_table.latest("key", before=9), [(0, 6), (1, 7), (2, 8)])
    assert_same_rows(keyed_table.latest("key"), [(0, 15), (1, 16), (2, 14)])


def measure_rows_read_per_batch(
    spark, tmp_path, output_dir, start_query: Callable, **row_factories: Callable
) -> list[int]:
    """Return the rows read per micro-batch, writing one file per table per batch and restarting halfway."""
    with recorded(spark, tmp_path) as recording:
        for part in range(20):
            for name, make_rows in row_factories.items():
                write_table(
                    path := tmp_path / f"{name}.parquet/{part}.parquet",
                    name,
                    make_rows(part),
                )
                os.utime(path, (1e9 + part, 1e9 + part))
            if part in (9, 19):
                run_and_drop_last_commit(start_query, output_dir)
    rows_read = recording.rows_read_per_batch()
    assert len(rows_read) == 20
    return rows_read


def test_hourly_counts_read_only_current_batch_predictions(spark, tmp_path, out):
    def make_rows(part: int) -> list[dict]:
        common_fields = {
            "isolation_forest": -1,
            "autoencoder": 1,
            "first_seen": START_MS + 1_000_000 * part,
        }
        return [
            {"row_id": row_id} | common_fields
            for row_id in range(100 * part, 100 * (part + 1))
        ]

    for part in range(20):
        write_table(
            tmp_path / f"run_predictions.parquet/{part}.parquet",
            "run_predictions",
            make_rows(part),
        )
    table_paths = (
        str(tmp_path / f"{name}.parquet") for name in ("run_flows", "run_predictions")
    )
    start_query = partial(
        hourly.stream_hourly_counts, spark, *table_paths, out, batch_bytes=1
    )
    assert (
        max(
            measure_rows_read_per_batch(
                spark, tmp_path, out, start_query, run_flows=make_rows
            )[10:]
        )
        < 4 * 100
    )
    assert_matches_reference_sql(
        hourly.current_hourly_counts(spark, out), "hourly_anomalies", tmp_path
    )
