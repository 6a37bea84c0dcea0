"""Feature engineering for logged flows, and log subsetting for trial runs."""

import logging

from pyspark.sql import DataFrame

from wiresift.functions.expressions import columns, aliased_columns, safe_divide
from wiresift.functions.network import FIRST_REGISTERED_PORT, SERVER_PORTS
from wiresift.operators.joins import join_lookup
from wiresift.operators.ordering import number_rows
from wiresift.operators.sampling import first_rows
from wiresift.storage import materialize_with_metrics

LOGGER = logging.getLogger(__name__)

# Cast to double so that extreme counter values cannot overflow.
TOTAL_BYTES = "(double(bytes_toserver) + bytes_toclient)"
TOTAL_PACKETS = "(double(pkts_toserver) + pkts_toclient)"
DURATION = "greatest((unix_micros(end_ts) - unix_micros(start_ts)) / 1e6, 0D)"
PROTO_NAME = "coalesce(proto, 'UNKNOWN')"

FEATURES = {
    "bytes_total": "try_add(bytes_toserver, bytes_toclient)",
    "pkts_total": "try_add(pkts_toserver, pkts_toclient)",
    "bytes_ratio": safe_divide("bytes_toserver + 1D", "bytes_toclient + 1D"),
    "pkts_ratio": safe_divide("pkts_toserver + 1D", "pkts_toclient + 1D"),
    "bytes_per_pkt": safe_divide(TOTAL_BYTES, f"{TOTAL_PACKETS} + 1"),
    "duration": DURATION,
    "bytes_per_sec": f"{TOTAL_BYTES} / ({DURATION} + 1)",
    "proto_encoded": "int(proto_encoded)",
    "is_server_port": f"if(dst_port IN {SERVER_PORTS}, 1, 0)",
    "is_high_dst_port": f"if(dst_port >= {FIRST_REGISTERED_PORT}, 1, 0)",
}


def with_flow_features(flows: DataFrame) -> DataFrame:
    """Add the volume, timing, protocol and port ``FEATURES``. ``flows`` is scanned twice and should be materialized."""
    protocols = flows.select(*aliased_columns(proto_name=PROTO_NAME)).distinct()
    codes = number_rows(protocols, ["proto_name"], "proto_encoded", start=0)
    encoded = join_lookup(
        flows.withColumns(columns(proto_name=PROTO_NAME)),
        codes,
        ["proto_name"],
        "line_id",
        "inner",
    )
    return encoded.withColumns(columns(**FEATURES)).select(*flows.columns, *FEATURES)


def first_flows(
    flows: DataFrame, alerts: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first ``limit`` flow events, numbered as ``flow_no``, and each matching alert once."""
    materialized, metrics = materialize_with_metrics(flows, flows="count(*)")
    if metrics["flows"] < limit:
        LOGGER.warning(
            "The log holds only %d of the %d flows asked for.", metrics["flows"], limit
        )
    subset = first_rows(materialized, "line_id", limit, "flow_no")
    return subset, join_lookup(
        alerts, subset.select("flow_id").distinct(), ["flow_id"], "line_id", "semi"
    )
