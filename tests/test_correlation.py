"""Tests for joining alerts to flows. All flows and alerts are synthetic."""

from tests.building import (
    START_MS,
    make_alert,
    make_flow,
    make_log_df,
    make_log_rows,
    random_traffic,
    table,
    write_table,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows
from wiresift.operators.correlation import attach_alerts_by_id, attach_alerts_by_time
from wiresift.queries.alerts import alerts_by_time_window
from wiresift.sources.sensor_log import alert_events, flow_events


def test_binned_range_join_matches_reference_sql(spark, either_join, tmp_path):
    flows, alerts = random_traffic()
    write_table(tmp_path / "run_flows.parquet", "run_flows", flows)
    write_table(tmp_path / "sensor_log.parquet", "sensor_log", make_log_rows(alerts))
    assert_matches_reference_sql(
        alerts_by_time_window(spark, str(tmp_path)), "alerts_by_time_window", tmp_path
    )


def test_window_bounds_are_inclusive_at_microsecond_precision(spark):
    offsets_us = {
        "early": -2_000_001,
        "first": -2_000_000,
        "last": 3_000_000,
        "late": 3_000_001,
    }
    alerts_df = alert_events(
        make_log_df(
            spark,
            [
                make_alert(offset_us, signature=name)
                for name, offset_us in offsets_us.items()
            ],
        )
    )
    flows_df = attach_alerts_by_time(
        table(spark, "run_flows", [make_flow(1, START_MS, START_MS + 1000)]),
        alerts_df,
        window_ms=2000,
    )
    assert_same_rows(
        flows_df.select("alert_count", "max_alert_severity", "alert_signatures"),
        [(2, None, "first | last")],
    )


def test_null_flow_id_matches_no_alerts(spark, either_join):
    alert_payloads = [
        {"signature": "b", "severity": 1},
        {"signature": "B", "severity": 3},
        {"signature": ""},
        {"signature": "b"},
    ]
    events = [
        {"event_type": "alert", "flow_id": flow_id, "alert": payload}
        for payload in alert_payloads
        for flow_id in (7, None)
    ]
    log_df = make_log_df(
        spark,
        events
        + [{"event_type": "flow", "flow_id": flow_id} for flow_id in (7, "7", None)],
    )
    flows_df = attach_alerts_by_id(flow_events(log_df), alert_events(log_df))
    expected = [(4, True, 3, 1, "B | b")] * 2 + [(0, False, None, None, "")]
    assert_same_rows(
        flows_df.select(
            "alert_count",
            "has_alert",
            "max_alert_severity",
            "worst_severity",
            "alert_signatures",
        ),
        expected,
    )
