"""Explicit schemas for the tables that jobs read and write. Schema inference is never used."""

Schema = dict[str, str]

ENDPOINTS: Schema = {
    "src_ip": "string",
    "dst_ip": "string",
    "src_port": "int",
    "dst_port": "int",
    "protocol": "int",
}

# Columns that identify a flow for analysts and for alert correlation. Timestamps are epoch milliseconds.
FLOW_IDENTITY: Schema = ENDPOINTS | dict.fromkeys(
    ["first_seen", "last_seen", "packets", "bytes"], "bigint"
)

# The 36 columns of a bidirectional flow record produced by flow metering.
FLOW: Schema = {
    **ENDPOINTS,
    "vlan_id": "int",
    **dict.fromkeys(["packets", "bytes"], "bigint"),
    **dict.fromkeys(
        ["packets_src2dst", "bytes_src2dst", "packets_dst2src", "bytes_dst2src"],
        "bigint",
    ),
    "duration": "double",
    **dict.fromkeys(["duration_src2dst_ms", "duration_dst2src_ms"], "bigint"),
    **dict.fromkeys(
        ["packet_rate", "byte_rate", "mean_iat", "std_iat", "min_iat", "max_iat"],
        "double",
    ),
    **dict.fromkeys(
        ["mean_packet_size", "std_packet_size", "min_packet_size", "max_packet_size"],
        "double",
    ),
    "tcp_flags": "int",
    **dict.fromkeys(["syn_count", "ack_count", "fin_count", "rst_count"], "bigint"),
    **dict.fromkeys(["application_name", "application_category_name"], "string"),
    **dict.fromkeys(["src2dst_packets_ratio", "src2dst_bytes_ratio"], "double"),
    **dict.fromkeys(["first_seen", "last_seen"], "bigint"),
}

# The 15 numeric features of a labelled flow dataset, mapping each normalized header to its accepted short alias.
MEASURE_SHORT_NAMES = {
    "flow_duration": "duration",
    "total_fwd_packets": "fwd_packets",
    "total_backward_packets": "bwd_packets",
    "total_length_of_fwd_packets": "fwd_bytes",
    "total_length_of_bwd_packets": "bwd_bytes",
    "fwd_packet_length_mean": "fwd_pkt_mean",
    "bwd_packet_length_mean": "bwd_pkt_mean",
    "flow_iat_mean": "iat_mean",
    "flow_iat_std": "iat_std",
    "fwd_iat_mean": "fwd_iat_mean",
    "bwd_iat_mean": "bwd_iat_mean",
    "syn_flag_count": "syn_count",
    "ack_flag_count": "ack_count",
    "psh_flag_count": "psh_count",
    "rst_flag_count": "rst_count",
}
MEASURES = list(MEASURE_SHORT_NAMES)
LABELLED_FLOW: Schema = {
    "destination_port": "int",
    **dict.fromkeys(MEASURES, "double"),
    "label": "string",
}

# Predicted labels are -1 for an anomaly and 1 for a normal flow.
PREDICTION: Schema = {
    "isolation_forest": "int",
    "isolation_forest_score": "double",
    "kmeans_cluster": "int",
    "autoencoder": "int",
    "autoencoder_reconstruction_error": "double",
}

# Maps each anomaly detector to its score column.
DETECTOR_SCORES = {
    "isolation_forest": "isolation_forest_score",
    "autoencoder": "autoencoder_reconstruction_error",
}

TABLES: dict[str, Schema] = {
    "packets": {
        "packet_id": "bigint",
        "capture_file": "string",
        "origin": "string",
        "ts": "timestamp_ltz",
        **ENDPOINTS,
        "vlan_id": "int",
        "wire_length": "int",
        "tcp_flags": "int",
        "payload": "binary",
    },
    "capture_files": {
        "fetch_id": "bigint",
        "file_path": "string",
        "origin": "string",
        "file_bytes": "binary",
    },
    "sensor_log": {"line_id": "bigint", "log_file": "string", "line_text": "string"},
    "log_archives": {"file_path": "string", "file_bytes": "binary"},
    "index_dumps": {"file_path": "string", "file_text": "string"},
    "flow_records": {"record_id": "bigint", "origin": "string", **FLOW},
    "labelled_flows": {"sample_id": "bigint", "ts": "timestamp_ltz", **LABELLED_FLOW},
    "labelled_files": {"file_path": "string", "file_bytes": "binary"},
    "run_flows": {"row_id": "bigint", **FLOW_IDENTITY},
    "run_features": {"row_id": "bigint", "features": "array<double>"},
    "run_predictions": {"row_id": "bigint", **PREDICTION},
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
