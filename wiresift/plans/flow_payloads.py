"""Job that exports each captured flow's payloads and most severe sensor alert for analyst review."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import columns
from wiresift.operators.correlation import attach_worst_alert
from wiresift.operators.joins import join_lookup
from wiresift.operators.metering import meter_with_packets
from wiresift.operators.reassembly import (
    DIRECTIONS,
    reassemble_payloads,
    payload_digests,
)
from wiresift.plans.flow_extraction import read_origins
from wiresift.schemas import ENDPOINTS
from wiresift.session import run_concurrently
from wiresift.sources.captures import capture_packets
from wiresift.sources.files import Source
from wiresift.sources.sensor_log import alert_events, read_log
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import materialize


def link_flow_payloads(
    spark: SparkSession,
    attack: Source,
    benign: str | None,
    log: Source,
    output_dir: str,
) -> DataFrame:
    """Extract each captured flow's payloads and join them to the sensor's flow ID and most severe alert.

    Writes ``payloads``, with each direction's bytes in chunks indexed by ``offset`` plus the flow's endpoints,
    timestamps and alert; ``flows``, with the payload size and SHA-256 per direction; and the decoded ``packets``.
    """
    output = OutputFolder(spark, output_dir)
    # Write the packets to a table so flow metering can read the header columns without scanning the payloads.
    packets = output.table(
        "packets", capture_packets(read_origins(spark, attack, benign))
    )
    metered_df, flow_packets = meter_with_packets(packets, wanted="length(payload) > 0")
    flows = metered_df.select(
        "file_path", "packet_no", "origin", *ENDPOINTS, "first_seen", "last_seen"
    )
    flows, alerts = run_concurrently(
        spark,
        lambda: materialize(
            flows.withColumns(columns(flow="struct(file_path, packet_no)"))
        ),
        lambda: alert_events(read_log(spark, log)),
    )
    enriched_df = materialize(attach_worst_alert(flows, alerts, key="flow"))
    parts = output.table(
        "payloads",
        join_lookup(
            reassemble_payloads(flow_packets), enriched_df, ["flow"], "offset", "inner"
        ),
    )
    summaries = enriched_df.join(payload_digests(parts), "flow", "left").drop("flow")
    return output.table(
        "flows", summaries.fillna(0, [f"{direction}_size" for direction in DIRECTIONS])
    )
