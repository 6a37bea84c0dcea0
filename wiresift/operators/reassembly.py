"""Reassemble the payloads sent in each direction of a flow.

Computing a digest requires the bytes in order, so each flow direction is processed by a single task. The active
timeout bounds its duration, and the task emits its bytes in parts, so the full payload need not fit in memory.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wiresift.functions.expressions import aliased_columns
from wiresift.operators.metering import packet_order

PART_BYTES = 1 << 18
DIRECTIONS = ("src2dst", "dst2src")
PART_FIELDS = "offset bigint, payload binary, sha256_so_far string"


def _iter_payload_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_stream = None
    offset = 0
    digest = hashlib.sha256()
    for batch in batches:
        stream_keys, payloads = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("side", "payload")
        )
        part_ids = pc.binary_length(batch["payload"]).to_numpy().cumsum() // PART_BYTES
        starts = np.flatnonzero(
            np.append(
                True, (stream_keys[1:] != stream_keys[:-1]) | (np.diff(part_ids) > 0)
            )
        )
        parts = []
        for start, stop in pairwise([*starts, len(batch)]):
            if stream_keys[start] != current_stream:
                current_stream = stream_keys[start]
                offset = 0
                digest = hashlib.sha256()
            digest.update(part_payload := b"".join(payloads[start:stop]))
            parts.append((offset, part_payload, digest.hexdigest()))
            offset += len(part_payload)
        key_columns = {name: batch[name].take(starts) for name in ("flow", "direction")}
        yield pa.record_batch(
            key_columns
            | dict(
                zip(("offset", "payload", "sha256_so_far"), map(pa.array, zip(*parts)))
            )
        )


def reassemble_payloads(flow_packets: DataFrame) -> DataFrame:
    """Concatenate the packet payloads from ``meter_with_packets`` per ``flow`` and ``direction``.

    Packets are ordered by timestamp; retransmissions are included and sequence numbers are ignored. Each row is a
    part starting at ``offset``, with the cumulative digest of all bytes through the end of that part.
    """
    direction = f"if(from_source, '{DIRECTIONS[0]}', '{DIRECTIONS[1]}')"
    order = ["ts", *packet_order(flow_packets)]
    payloads = flow_packets.select(
        "flow",
        *order,
        "payload",
        *aliased_columns(direction=direction, side=f"to_json(flow) || {direction}"),
    )
    sorted_df = (
        payloads.repartition("side").sortWithinPartitions("side", *order).drop(*order)
    )
    schema = StructType(
        [
            *payloads.select("flow", "direction").schema.toNullable(),
            *StructType.fromDDL(PART_FIELDS),
        ]
    )
    return sorted_df.mapInArrow(_iter_payload_parts, schema)


def payload_digests(parts: DataFrame) -> DataFrame:
    """Return each direction's size and SHA-256 per ``flow`` from ``reassemble_payloads``; null if it sent nothing."""
    aggs = {"size": "sum(length(payload))", "sha256": "max_by(sha256_so_far, offset)"}
    directional_aggs = {
        f"{direction}_{name}": f"{expr} FILTER (WHERE direction = '{direction}')"
        for name, expr in aggs.items()
        for direction in DIRECTIONS
    }
    return parts.groupBy("flow").agg(*aliased_columns(**directional_aggs))
