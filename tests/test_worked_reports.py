"""Tests comparing reports with hand-calculated results on small tables of synthetic traffic."""

import math

import pytest

from tests.building import START_MS, make_alert, make_flow, make_log_rows, write_table
from tests.comparing import assert_same_rows
from wiresift.queries import alerts, logs, runs
from wiresift.schemas import PREDICTION

# Maps row ID to (destination port, protocol, prediction).
RUN_RECORDS = {
    1: (22, 6, (-1, -0.70, 0, -1, 9.0)),
    2: (22, 17, (-1, -0.65, 0, 1, 1.0)),
    3: (80, 17, (-1, -0.60, 0, 1, math.nan)),
    4: (80, 17, (1, -0.50, 0, -1, 5.0)),
    5: (443, 6, (1, -0.40, 0, 1, 3.0)),
    6: (None, None, (1, -0.30, 0, 1, 2.0)),
}
ALERTS = [
    (1, "TCP", "scan | brute "),
    (1, "TCP", "scan"),
    (2, "UDP", "Scan"),
    (4, "UDP", "flood"),
]


def make_endpoints(row_id: int) -> tuple:
    return f"host{row_id}", 1000, "server", RUN_RECORDS[row_id][0]


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("worked")
    flows = [
        make_flow(row_id, START_MS, START_MS, make_endpoints(row_id), protocol)
        for row_id, (_, protocol, _) in RUN_RECORDS.items()
    ]
    alert_events = [
        make_alert(0, make_endpoints(row_id), proto, signature=text, category="c")
        for row_id, proto, text in ALERTS
    ]
    tables = {
        "run_flows": [*flows, make_flow(7, START_MS, START_MS)],
        "run_predictions": [
            {"row_id": row_id} | dict(zip(PREDICTION, row[2]))
            for row_id, row in RUN_RECORDS.items()
        ],
        "run_features": [
            {"row_id": row_id, "features": []} for row_id in (1, 2, 3, 4, 5, 8)
        ],
        "sensor_log": make_log_rows(alert_events),
    }
    for name, rows in tables.items():
        write_table(input_dir / f"{name}.parquet", name, rows)
    return str(input_dir)


def test_counts_predictions_by_model_and_class(spark, run_dir):
    forest = [
        ("isolation_forest", "normal", 3, 0.5),
        ("isolation_forest", "anomaly", 3, 0.5),
    ]
    autoencoder = [
        ("autoencoder", "normal", 4, 2 / 3),
        ("autoencoder", "anomaly", 2, 1 / 3),
    ]
    assert_same_rows(runs.verdict_counts(spark, run_dir), forest + autoencoder)


def test_prediction_alignment_reports_unmatched_rows(spark, run_dir):
    expected = [
        (6, True, False, True),
        (7, True, False, False),
        (8, False, True, False),
    ]
    assert_same_rows(runs.prediction_alignment(spark, run_dir), expected)


def test_protocol_distribution_breaks_ties_by_lowest_number(spark, run_dir):
    expected = [
        ("anomaly", 1, 17, 2),
        ("anomaly", 2, 6, 1),
        ("normal", 1, 6, 1),
        ("normal", 2, 17, 1),
    ]
    assert_same_rows(runs.protocol_distribution(spark, run_dir), expected)


def test_port_count_is_zero_outside_top_fifteen_per_class(spark, tmp_path):
    normal = [*range(100, 114)] * 2 + [0, 5]
    anomalous = [5, 5, 113]
    ports = [(port, 1) for port in normal] + [(port, -1) for port in anomalous]
    rows = [
        {"row_id": n, "dst_port": port, "isolation_forest": label}
        for n, (port, label) in enumerate(ports)
    ]
    for name in ("run_flows", "run_predictions"):
        write_table(tmp_path / f"{name}.parquet", name, rows)
    expected = [(0, 1, 0), (5, 0, 2), *((port, 2, 0) for port in range(100, 113))]
    assert_same_rows(runs.port_distribution(spark, str(tmp_path)), expected)


def test_reconstruction_errors_order_normal_flows_first(spark, run_dir):
    points = [
        (2, "normal", 1.0),
        (3, "normal", None),
        (5, "normal", 3.0),
        (6, "normal", 2.0),
    ]
    points += [(1, "anomaly", 9.0), (4, "anomaly", 5.0)]
    expected = [
        (row_id, label, position, error, 8.2)
        for position, (row_id, label, error) in enumerate(points)
    ]
    assert_same_rows(runs.reconstruction_errors_by_verdict(spark, run_dir), expected)


def test_top_alert_texts_splits_trims_and_breaks_ties_by_code_point(spark, run_dir):
    rankings = {
        ("signature", "isolation_forest"): [("scan", 2), ("Scan", 1), ("brute", 1)],
        ("signature", "autoencoder"): [("scan", 2), ("brute", 1), ("flood", 1)],
        ("signature", "both"): [("scan", 2), ("brute", 1)],
        ("category", "isolation_forest"): [("c", 2)],
        ("category", "autoencoder"): [("c", 2)],
    }
    expected = [
        (*key, rank, *entry)
        for key, entries in rankings.items()
        for rank, entry in enumerate(entries, 1)
    ]
    assert_same_rows(alerts.top_alert_texts(spark, run_dir), expected)


def test_autoencoder_confusion_matrix_and_classification_report(spark, run_dir):
    confusion_df = (
        alerts.alert_confusion_matrix(spark, run_dir)
        .filter("model = 'autoencoder'")
        .drop("model")
    )
    expected = [
        ("attack", "attack", 2),
        ("attack", "benign", 1),
        ("benign", "attack", 0),
        ("benign", "benign", 3),
    ]
    assert_same_rows(confusion_df, expected)
    report_df = (
        alerts.alert_class_report(spark, run_dir)
        .filter("model = 'autoencoder'")
        .drop("model")
    )
    means = (7 / 8, 5 / 6, 29 / 35, 6)
    entries = [
        ("attack", 1.0, 2 / 3, 0.8, 3),
        ("benign", 0.75, 1.0, 6 / 7, 3),
        ("macro", *means),
        ("weighted", *means),
    ]
    assert_same_rows(report_df, [(*entry, 5 / 6) for entry in entries])


def test_detection_threshold_is_inclusive(spark, run_dir):
    sweep_df = alerts.alert_threshold_sweep(spark, run_dir).filter(
        "threshold_pct IN (30, 60, 65, 75)"
    )
    expected = [
        (30, 3, 3, 0, 0, 0.5, 1.0, 1.0, 2 / 3),
        (60, 2, 1, 1, 2, 2 / 3, 2 / 3, 1 / 3, 2 / 3),
        (65, 2, 0, 1, 3, 1.0, 2 / 3, 0.0, 0.8),
        (75, 0, 0, 3, 3, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(sweep_df, expected, tolerance=1e-8)


def test_log_box_plot_stats_and_volume_histogram(spark, tmp_path):
    events = [
        {"event_type": "flow", "flow": {"bytes_toserver": num_bytes}}
        for num_bytes in (0, 10, "20", 30, 120, None)
    ]
    write_table(tmp_path / "sensor_log.parquet", "sensor_log", make_log_rows(events))
    stats_df = logs.event_box_stats(spark, str(tmp_path)).filter(
        "field IN ('flow.bytes_toserver', 'src_port')"
    )
    assert_same_rows(
        stats_df,
        [
            ("flow.bytes_toserver", 5, 10.0, 20.0, 30.0, 0, 30, 1),
            ("src_port", 0, *[None] * 5, 0),
        ],
    )
    bin_counts = {0: 2, 5: 1, 10: 1, 15: 1, 59: 1}
    expected = [
        (bin_no, 2.0 * bin_no, 2.0 * bin_no + 2, bin_counts.get(bin_no, 0))
        for bin_no in range(60)
    ]
    assert_same_rows(logs.volume_histogram(spark, str(tmp_path)), expected)


def test_log_summary_and_directionality_with_single_anomaly(spark, tmp_path):
    volumes = [{"bytes_toserver": 5}] * 49 + [
        {"bytes_toserver": 9000, "bytes_toclient": 7}
    ]
    flow_events = [
        {"event_type": "flow", "flow_id": max(i, 1), "flow": volume}
        for i, volume in enumerate(volumes)
    ]
    alert_events = [
        {"event_type": "alert", "flow_id": flow_id}
        for flow_id in (1, 49, 49, 777, None)
    ]
    write_table(
        tmp_path / "sensor_log.parquet",
        "sensor_log",
        make_log_rows(flow_events + alert_events),
    )
    assert_same_rows(
        logs.log_detection_summary(spark, str(tmp_path)),
        [(50, 5, 3, 1, 3, 1, 1.0, 1 / 3)],
    )
    expected = [(line_id, line_id, 5, 0, 0) for line_id in range(1, 50)] + [
        (50, 50, 9000, 7, 1)
    ]
    assert_same_rows(logs.log_flow_directionality(spark, str(tmp_path)), expected)
