WITH measures AS (
    SELECT
        sample_id,
        label,
        if(isfinite(COLUMNS(* EXCLUDE (sample_id, ts, label))), COLUMNS(* EXCLUDE (sample_id, ts, label)), NULL)
    FROM labelled_flows
),
volumes AS (
    SELECT
        *,
        total_fwd_packets AS fwd_packets,
        total_backward_packets AS bwd_packets,
        total_length_of_fwd_packets AS fwd_bytes,
        total_length_of_bwd_packets AS bwd_bytes,
        flow_duration AS duration
    FROM measures
)
SELECT
    sample_id,
    fwd_packets / nullif(fwd_packets + bwd_packets + 1, 0) AS fwd_pkt_ratio,
    bwd_packets / nullif(fwd_packets + bwd_packets + 1, 0) AS bwd_pkt_ratio,
    fwd_bytes / nullif(fwd_bytes + bwd_bytes + 1, 0) AS fwd_bytes_ratio,
    bwd_bytes / nullif(fwd_bytes + bwd_bytes + 1, 0) AS bwd_bytes_ratio,
    ln(1 + if(fwd_packets < 0, 0, fwd_packets)) AS log_fwd_packets,
    ln(1 + if(bwd_packets < 0, 0, bwd_packets)) AS log_bwd_packets,
    ln(1 + if(fwd_bytes < 0, 0, fwd_bytes)) AS log_fwd_bytes,
    ln(1 + if(bwd_bytes < 0, 0, bwd_bytes)) AS log_bwd_bytes,
    ln(1 + if(duration < 0, 0, duration)) AS log_duration,
    fwd_packet_length_mean / nullif(bwd_packet_length_mean + 1, 0) AS pkt_size_ratio,
    fwd_iat_mean / nullif(bwd_iat_mean + 1, 0) AS iat_ratio,
    if(label ILIKE '%benign%', 0, 1) AS binary_label,
    if(binary_label = 0, 'BENIGN', label) AS attack_type
FROM volumes
