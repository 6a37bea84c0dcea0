"""Queries over fetched packet capture files."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.plans import capture_files
from wiresift.plans.capture_run import run_capture_analysis
from wiresift.plans.flow_extraction import extract_flows
from wiresift.plans.flow_payloads import link_flow_payloads
from wiresift.schemas import ENDPOINTS, PREDICTION
from wiresift.sources.tables import read_table
from wiresift.storage import new_scratch_path

FIRST_PACKET_KEY = ["file_path", "packet_no", "origin"]


def capture_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetched capture decompresses, has a known format and is complete."""
    files = read_table(spark, data_dir, "capture_files")
    return capture_files.check_captures(
        spark, files, new_scratch_path(spark, "capture-audit")
    )


def capture_refetch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched captures and return the version retained for each path."""
    files = read_table(spark, data_dir, "capture_files")
    return capture_files.upsert_captures(
        spark, files, new_scratch_path(spark, "capture-store")
    )


def capture_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each origin's packet records in timestamp order and return them with an MD5 digest of each frame."""
    files = read_table(spark, data_dir, "capture_files")
    return capture_files.merge_captures(
        spark, files, new_scratch_path(spark, "capture-merge")
    ).selectExpr(
        *FIRST_PACKET_KEY,
        "merged_no",
        "ts",
        "wire_length",
        "length(frame) AS captured_length",
        "md5(frame) AS frame_md5"
    )


def capture_packet_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the link, network and transport headers of every packet in the valid captures."""
    files = read_table(spark, data_dir, "capture_files")
    packets = capture_files.decode_captures(
        spark, files, new_scratch_path(spark, "capture-decode")
    )
    header_cols = [
        "vlan_id",
        "src_ip",
        "dst_ip",
        "protocol",
        "src_port",
        "dst_port",
        "tcp_flags",
    ]
    return packets.selectExpr(
        *FIRST_PACKET_KEY,
        "ts",
        "wire_length",
        *header_cols,
        "length(payload) AS payload_length"
    )


def capture_flow_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bidirectional flows from the valid captures, with their volumes, rates and direction ratios."""
    flows = extract_flows(
        spark,
        read_table(spark, data_dir, "capture_files"),
        None,
        new_scratch_path(spark, "flows"),
    )
    metric_cols = [
        "first_seen",
        "last_seen",
        "packets",
        "bytes",
        "duration",
        "packet_rate",
        "byte_rate",
    ]
    return flows.select(
        *FIRST_PACKET_KEY,
        *ENDPOINTS,
        "vlan_id",
        *metric_cols,
        "src2dst_packets_ratio",
        "src2dst_bytes_ratio"
    )


def capture_anomaly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models and return every captured flow with its predictions and matching alerts."""
    files = read_table(spark, data_dir, "capture_files")
    log = read_table(spark, data_dir, "sensor_log")
    flows = run_capture_analysis(
        spark, files, None, new_scratch_path(spark, "capture-run"), log
    )
    return flows.select(
        *FIRST_PACKET_KEY,
        "first_seen",
        "packets",
        "bytes",
        *PREDICTION,
        "alert_count",
        "alert_signatures"
    )


def flow_payload_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured flow's payload size and digest per direction, along with its most severe alert."""
    files = read_table(spark, data_dir, "capture_files")
    log = read_table(spark, data_dir, "sensor_log")
    flows = link_flow_payloads(
        spark, files, None, log, new_scratch_path(spark, "flow-payloads")
    )
    payload_cols = ["src2dst_size", "dst2src_size", "src2dst_sha256", "dst2src_sha256"]
    return flows.select(
        *FIRST_PACKET_KEY,
        *payload_cols,
        "alert_count",
        "alert_line_id",
        "sensor_flow_id",
        "signature",
        "category"
    )
