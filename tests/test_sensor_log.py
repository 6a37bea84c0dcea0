"""Tests for sensor log parsing. All log lines, including malformed ones, are synthetic."""

import gzip
from datetime import UTC, datetime

import pytest

from tests.building import make_log_df, write_files
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql
from wiresift.errors import InputError
from wiresift.models.event_encoder import EventEncoder
from wiresift.operators.log_flows import first_flows, with_flow_features
from wiresift.queries import logs
from wiresift.reports.logs import estimated_cardinalities, ingest_stats
from wiresift.sources import sensor_log


def test_only_single_json_objects_are_events(spark):
    blank = ["", " \t\r\n"]
    malformed = [
        "{bad",
        "[1]",
        "42",
        "null",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},5]',
    ]
    malformed += ['{"a":NaN}', '{"a":1,}', "{'a':1}", " ", '{"a":"']
    others = [
        "{}",
        ' {"event_type":"Flow"}\r',
        '{"event_type":["flow"]}',
        '{"event_type":"flow","event_type":"dns"}',
    ]
    flows = ['{"event_type":"dns","event_type":"flow"}', r'{"event_type":"flow"}']
    log_df = make_log_df(spark, blank + malformed + others + flows)
    counts = (len(blank), len(malformed), len(flows), 0, len(others))
    assert_same_rows(
        ingest_stats(log_df),
        [(name, sum(counts), *counts, 0) for name in ("events.json", "ALL")],
    )
    assert sensor_log.flow_events(log_df).count() == len(flows)


def test_invalid_field_becomes_null_without_dropping_row(spark):
    ports = [80, "80", -1, 80.5, "8o", "", True, [80], {"n": 80}, None, 2**31, "80\n"]
    flows_df = sensor_log.flow_events(
        make_log_df(
            spark,
            [
                {"event_type": "flow", "dest_port": port, "proto": port}
                for port in ports
            ],
        )
    )
    expected_ports = [80, 80, -1] + [None] * 9
    expected_protos = [port if isinstance(port, str) else None for port in ports]
    assert collect_rows(
        flows_df.orderBy("line_id").select("dst_port", "proto")
    ) == list(zip(expected_ports, expected_protos))


def test_timestamps_require_and_apply_utc_offset(spark):
    valid = [
        "2025-03-03T12:00:00Z",
        "2025-03-03T14:00:00.000000+0200",
        "2025-03-03T06:30:00-05:30",
    ]
    invalid = ["2025-03-03T12:00:00", "2025-02-30T12:00:00Z", "2025", "", 1740960000]
    alerts_df = sensor_log.alert_events(
        make_log_df(
            spark, [{"event_type": "alert", "timestamp": ts} for ts in valid + invalid]
        )
    )
    noon = datetime(2025, 3, 3, 12, tzinfo=UTC)
    assert collect_rows(alerts_df.orderBy("line_id").select("alert_ts")) == [
        (noon,)
    ] * len(valid) + [(None,)] * len(invalid)


def test_parses_fallback_and_array_fields(spark):
    log_df = make_log_df(
        spark,
        [
            {
                "event_type": "flow",
                "dest_ip": "",
                "dst_ip": "b",
                "flow": {"vlan": [7, 8], "pkts_toserver": "n/a"},
            },
            {
                "event_type": "flow",
                "dest_ip": "",
                "flow": {"vlan": 9},
                "dns": {"query": [{"rrname": "x"}, {"rrname": "y"}]},
            },
            {
                "event_type": "flow",
                "dest_ip": "a",
                "dst_ip": "b",
                "flow": "none",
                "dns": {"query": {"rrname": "z"}},
            },
        ],
    )
    flows_df = sensor_log.flow_events(log_df).select("dst_ip", "vlan", "pkts_toserver")
    assert_same_rows(flows_df, [("b", 7, 0), (None, 9, 0), ("a", None, 0)])
    assert_same_rows(
        sensor_log.wide_events(log_df).select("dest_ip", "dns_query_rrname"),
        [("", None), ("", "x"), ("a", "z")],
    )


def test_file_event_does_not_fall_back_to_request_body(spark):
    body = {"http": {"request_body": " "}}
    log_df = make_log_df(
        spark,
        [
            body,
            body | {"fileinfo": None},
            body | {"fileinfo": {"magic": "m", "sha256": "s"}},
            {"fileinfo": {"magic": ""}},
        ],
    )
    assert_same_rows(
        sensor_log.extract_payloads(log_df).select("source", "sha256", "payload"),
        [("http", None, " "), ("fileinfo", "s", "m")],
    )


def test_features_handle_zero_divisors_and_reversed_timestamps(spark):
    flow = {
        "bytes_toclient": -1,
        "pkts_toclient": -1,
        "start": "2025-03-03T12:00:01Z",
        "end": "2025-03-03T12:00:00Z",
    }
    row = with_flow_features(
        sensor_log.flow_events(
            make_log_df(spark, [{"event_type": "flow", "flow": flow}])
        )
    ).first()
    assert (
        row.bytes_ratio,
        row.pkts_ratio,
        row.bytes_per_pkt,
        row.duration,
        row.bytes_per_sec,
    ) == (0, 0, 0, 0, -1)


def test_first_flows_returns_matching_alerts_without_duplicates(spark, caplog):
    flows = [{"event_type": "flow", "flow_id": flow_id} for flow_id in (5, 5, None, 6)]
    log_df = make_log_df(
        spark,
        flows
        + [{"event_type": "alert", "flow_id": flow_id} for flow_id in (5, 6, None)],
    )
    flows_df, alerts_df = first_flows(
        sensor_log.flow_events(log_df), sensor_log.alert_events(log_df), 3
    )
    assert_same_rows(flows_df.select("line_id", "flow_no"), [(1, 1), (2, 2), (3, 3)])
    assert collect_rows(alerts_df.select("line_id")) == [(5,)]
    assert not caplog.text
    first_flows(sensor_log.flow_events(log_df), sensor_log.alert_events(log_df), 9)
    assert "only 4 of the 9" in caplog.text


def test_lines_are_numbered_in_order_across_splits(spark, tmp_path, setting):
    plain_lines = [f"line {i}" for i in range(3000)]
    input_dir = write_files(
        tmp_path,
        {
            "a/one.json": "\n".join(plain_lines),
            "b/two.json.gz": gzip.compress(b"x\n\n\xffy\n"),
        },
    )
    with setting("spark.sql.files.maxPartitionBytes", "4096"):
        lines = sensor_log.read_log(spark, input_dir).orderBy("line_id").collect()
    assert [line.line_text for line in lines] == [*plain_lines, "x", "", "�y"]
    assert [(line.line_id, line.line_no) for line in lines[2999:]] == [
        (3000, 3000),
        (3001, 1),
        (3002, 2),
        (3003, 3),
    ]
    with pytest.raises(InputError, match="not found"):
        sensor_log.read_log(spark, f"{input_dir}/absent")


def test_line_ids_are_stable_when_split_size_changes_and_file_grows(
    spark, tmp_path, setting
):
    lines = [f"line {i}" for i in range(5000)]
    input_dir = write_files(
        tmp_path / "in", {"a": "\n".join(lines[:-1]) + "\n", "b": lines[-1]}
    )
    with setting("spark.sql.files.maxPartitionBytes", "10000"):
        log_df = sensor_log.read_log(spark, input_dir)
    with open(f"{input_dir}/a", "a") as log_file:
        log_file.write("one more\n")
    assert_same_rows(log_df.select("line_id", "line_text"), enumerate(lines, 1))


def test_estimated_cardinalities_are_within_tolerance(spark, data_dir):
    cells = run_reference_sql("event_text_cells", data_dir).to_pandas()
    cells = cells.merge(
        run_reference_sql("parsed_lines", data_dir)
        .select(["line_id", "log_file"])
        .to_pandas()
    )
    estimates = logs.event_cardinality_approx(spark, data_dir).collect()
    assert len(estimates) == 12 * (cells.log_file.nunique() + 1)
    for row in estimates:
        values = cells.text[
            (cells.field == row.field)
            & ((cells.log_file == row.log_file) | (row.log_file == "ALL"))
        ]
        assert row.present == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_estimated_cardinalities_count_empty_strings(spark):
    estimates = (
        estimated_cardinalities(make_log_df(spark, [{"proto": ""}, "{bad"]))
        .where("log_file = 'ALL'")
        .collect()
    )
    assert {
        row.field: row.distinct_estimate
        for row in estimates
        if row.distinct_estimate != 0
    } == {"proto": 1}


def test_saved_encoder_handles_unseen_categories(spark, either_join, out):
    train_events = [
        {"src_ip": f"host{i:02}", "proto": "TCP", "src_port": i} for i in range(51)
    ] + [{}]
    EventEncoder.fit(sensor_log.wide_events(make_log_df(spark, train_events))).save(
        spark, out
    )
    test_df = sensor_log.wide_events(
        make_log_df(
            spark,
            [{"src_ip": "new", "proto": "GRE", "src_port": 25}, {"src_ip": "host07"}],
        )
    )
    encoded_df = EventEncoder.load(spark, out).transform(test_df).orderBy("line_id")
    assert collect_rows(encoded_df.select("proto", "features")) == [
        ("GRE", [0, -1, 0, 0]),
        (None, [0, 7, 0, 1]),
    ]
