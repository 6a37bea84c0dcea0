-- uses: log_flow_events
SELECT
    line_id,
    bytes_toserver + bytes_toclient AS bytes_total,
    pkts_toserver + pkts_toclient AS pkts_total,
    coalesce((bytes_toserver + 1) / nullif(bytes_toclient + 1, 0), 0) AS bytes_ratio,
    coalesce((pkts_toserver + 1) / nullif(pkts_toclient + 1, 0), 0) AS pkts_ratio,
    coalesce(bytes_total / nullif(pkts_total + 1, 0), 0) AS bytes_per_pkt,
    greatest((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6, 0) AS duration,
    bytes_total / (duration + 1) AS bytes_per_sec,
    CAST(dense_rank() OVER (ORDER BY coalesce(proto, 'UNKNOWN')) - 1 AS INTEGER) AS proto_encoded,
    if(dst_port IN (22, 23, 25, 53, 80, 110, 143, 443), 1, 0) AS is_server_port,
    if(dst_port >= 1024, 1, 0) AS is_high_dst_port
FROM log_flow_events
