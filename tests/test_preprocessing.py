"""Tests for preprocessing flow records and labelled datasets. All records and CSV files are synthetic."""

import csv
import hashlib
import io
import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.building import (
    read_table_rows,
    table,
    write_files,
    read_csv_output,
    read_json_output,
)
from tests.comparing import assert_same_rows, collect_rows
from wiresift.errors import InputError
from wiresift.functions.expressions import aliased_columns
from wiresift.functions.network import is_private
from wiresift.models.preprocessor import FlowPreprocessor
from wiresift.plans.preprocessing import (
    downsample_flows,
    load_labelled_csvs,
    preprocess_flows,
)
from wiresift.schemas import FLOW
from wiresift.sources.flow_files import read_keyed_table
from wiresift.sources.sinks import OutputFolder
from wiresift.sources.tables import read_table

EDGE_CASE_VALUES = {
    "duration": [1.0, math.inf, None, 4.0],
    "byte_rate": [math.nan, None, -math.inf, 2.0],
    "packets": [1, 2, 3, 10],
    "tcp_flags": [0, 0, None, 0],
    "application_name": ["b", ' B,"', None, ""],
    "src_ip": ["same", None, "same", "same"],
}
EDGE_CASE_RECORDS = [
    {"record_id": n, "origin": "attack"}
    | {name: values[n] for name, values in EDGE_CASE_VALUES.items()}
    for n in range(4)
]


def test_columns_are_dropped_imputed_and_encoded(spark, out):
    features_df = preprocess_flows(
        spark,
        table(spark, "flow_records", EDGE_CASE_RECORDS + EDGE_CASE_RECORDS[:1]),
        None,
        out,
    )
    preprocessor = FlowPreprocessor.load(spark, f"{out}/preprocessor.json")
    assert preprocessor.names == [
        "packets",
        "duration",
        *(f"application_name_{value}" for value in ("", ' B,"', "b")),
    ]
    assert {"byte_rate", "tcp_flags", "src_ip", "vlan_id"} <= set(
        preprocessor.dropped_columns
    )
    expected = [
        [0, 0, 0, 0, 1],
        [1 / 9, 0.5, 0, 1, 0],
        [2 / 9, 0.5, 1, 0, 0],
        [1, 1, 1, 0, 0],
    ]
    assert_same_rows(features_df, enumerate(expected))
    assert_same_rows(
        preprocessor.transform(table(spark, "flow_records", EDGE_CASE_RECORDS)),
        features_df,
    )
    unseen_df = table(
        spark,
        "flow_records",
        [{"record_id": 9, "packets": 19, "application_name": "new"}],
    )
    assert collect_rows(preprocessor.transform(unseen_df)) == [(9, [2, 0.5, 0, 0, 0])]


def test_string_columns_with_over_100_distinct_values_are_hashed(spark):
    records = [
        {"record_id": n, "src_ip": f"host{n}", "dst_ip": f"host{n % 100}"}
        for n in range(101)
    ]
    flows_df = table(spark, "flow_records", records)
    preprocessor = FlowPreprocessor.fit(flows_df)
    assert (preprocessor.names[0], len(preprocessor.names)) == ("src_ip_hash", 101)
    buckets = [
        int(hashlib.md5(record["src_ip"].encode()).hexdigest()[:8], 16) % 1000
        for record in records
    ]
    scaled = [
        (bucket - min(buckets)) / (max(buckets) - min(buckets)) for bucket in buckets
    ]
    assert_same_rows(
        preprocessor.transform(flows_df).selectExpr("record_id", "features[0]"),
        enumerate(scaled),
    )


@pytest.mark.parametrize(
    "scaler, centre, spread",
    [("standard", 4, np.std([1, 2, 3, 10])), ("robust", 2.5, 3), ("auto", 1, 9)],
)
def test_scalers_fit_expected_centre_and_spread(spark, scaler, centre, spread):
    packets_feature = FlowPreprocessor.fit(
        table(spark, "flow_records", EDGE_CASE_RECORDS), scaler
    ).features[0]
    assert (packets_feature.centre, packets_feature.spread) == pytest.approx(
        (centre, spread)
    )


def test_flows_round_trip_through_csv_with_positional_ids(spark, out):
    records_df = table(spark, "flow_records", EDGE_CASE_RECORDS).coalesce(1)
    OutputFolder(spark, out).csv("flows", records_df.select(*FLOW))
    assert_same_rows(
        read_keyed_table(spark, f"{out}/flows", "record_id", FLOW),
        records_df.drop("origin").replace(math.nan, None, "byte_rate"),
    )
    assert preprocess_flows(
        spark, f"{out}/flows", f"{out}/flows", out
    ).count() == 2 * len(EDGE_CASE_RECORDS)


def test_sample_and_identity_outputs_contain_same_records(spark, data_dir, out):
    sampling_df = downsample_flows(
        spark, read_table(spark, data_dir, "flow_records"), None, out, rate=0.3, seed=7
    )
    sampled_ids_df = sampling_df.filter("kept").select("record_id")
    for name in ("sampled_flows", "identity"):
        assert_same_rows(
            spark.read.parquet(f"{out}/{name}").select("record_id"), sampled_ids_df
        )
    counts = read_json_output(f"{out}/sample.json")
    assert counts["flows_before"] == len(
        {row["record_id"] for row in read_table_rows(data_dir, "flow_records")}
    )
    assert abs(counts["flows_after"] - 0.3 * counts["flows_before"]) < 1.5 * math.sqrt(
        counts["flows_before"]
    )


def test_private_addresses(spark):
    private = ["10.0.0.1", "010.999.x.", "172.16.0.1", "172.031..", "192.168.1.1"]
    public = [
        None,
        "",
        "10.0.0",
        "10.0.0.1.2",
        " 10.0.0.1",
        "10.x.0.1",
        "172.15.0.1",
        "172.32.0.1",
        "192.169.0.1",
        "10.٣.0.1",
    ]
    df = spark.createDataFrame(
        [(address,) for address in private + public], "ip string"
    )
    assert_same_rows(
        df.select("ip", *aliased_columns(private=is_private("ip"))),
        [(ip, ip in private) for ip in private + public],
    )


def test_inconsistent_csv_files_load_as_one_table(spark, tmp_path, out):
    header = " Label, Flow Duration ,LABEL,Odd `Extra\r\n"
    body = (
        '"a, ""b""\nc",Infinity,x,1\r\n\r\n'
        + header
        + 'é,1,2,3,4\r\n,\r\nd"\re,1f\r\n"",NaN'
    )
    files = {
        "a.csv": "﻿" + header + body,
        "b.CSV": "\ndestination port,label\n80,Déni\n".encode("latin-1"),
        "c.csv": "",
    }
    labelled_df = load_labelled_csvs(spark, write_files(tmp_path / "in", files), out)
    expected = [
        (1, None, math.inf, 'a, "b"\nc', "1"),
        (4, *[None] * 4),
        (5, None, None, 'd"\re', None),
        (6, *[None] * 4),
    ]
    actual_df = labelled_df.select(
        "record_no", "destination_port", "flow_duration", "label", "`odd_``extra`"
    )
    assert_same_rows(actual_df, [*expected, (1, 80, None, "Déni", None)])
    assert sorted(read_csv_output(f"{out}/rejected").problem) == [
        "repeated_header",
        "too_many_cells",
    ]
    assert sorted(read_csv_output(f"{out}/files").rows) == [0, 1, 4]
    with pytest.raises(InputError, match="no labelled CSV"):
        load_labelled_csvs(
            spark, write_files(tmp_path / "none", {"notes.txt": "x"}), out
        )


def _cast_cell(cell: str | None, data_type: str):
    if not cell or cell == "NaN" and data_type != "string":
        return None
    return {"string": str, "int": int, "double": float}[data_type](cell)


def test_quoted_line_breaks_round_trip_through_csv(spark, out):
    flows = [
        {"src_ip": text, "packets": i}
        for i, text in enumerate(["a", 'two\nlines, "quoted"', "", "b"])
    ]
    OutputFolder(spark, out).csv(
        "flows", table(spark, "flow_records", flows).select(*FLOW).coalesce(1)
    )
    actual_df = read_keyed_table(spark, f"{out}/flows", "record_id", FLOW).select(
        "record_id", "packets", "src_ip"
    )
    assert_same_rows(
        actual_df,
        [(flow["packets"], flow["packets"], flow["src_ip"]) for flow in flows],
    )


def test_unclosed_quote_in_large_file_raises(spark, tmp_path, out):
    # The malformed file is synthetic.
    input_dir = write_files(
        tmp_path / "in", {"a.csv": 'Label\n"BENIGN\n' + "BENIGN\n" * 700_000}
    )
    with pytest.raises(PythonException, match="a.csv has an unclosed quote"):
        load_labelled_csvs(spark, input_dir, out)
