-- uses: packet_flow_meter, flow_packet_statistics, flow_tcp_flags
SELECT
    flow_id AS sample_id,
    make_timestamptz(1000 * first_seen) AS ts,
    dst_port AS destination_port,
    1e3 * (last_seen - first_seen) AS flow_duration,
    CAST(packets_src2dst AS DOUBLE) AS total_fwd_packets,
    CAST(packets_dst2src AS DOUBLE) AS total_backward_packets,
    CAST(bytes_src2dst AS DOUBLE) AS total_length_of_fwd_packets,
    CAST(bytes_dst2src AS DOUBLE) AS total_length_of_bwd_packets,
    bytes_src2dst / packets_src2dst AS fwd_packet_length_mean,
    bytes_dst2src / greatest(packets_dst2src, 1) AS bwd_packet_length_mean,
    1e3 * mean_iat AS flow_iat_mean,
    1e3 * std_iat AS flow_iat_std,
    1e3 * duration_src2dst_ms / greatest(packets_src2dst - 1, 1) AS fwd_iat_mean,
    1e3 * duration_dst2src_ms / greatest(packets_dst2src - 1, 1) AS bwd_iat_mean,
    CAST(syn_count AS DOUBLE) AS syn_flag_count,
    CAST(ack_count AS DOUBLE) AS ack_flag_count,
    CAST(psh_count AS DOUBLE) AS psh_flag_count,
    CAST(rst_count AS DOUBLE) AS rst_flag_count,
    origin AS label
FROM packet_flow_meter JOIN flow_packet_statistics USING (flow_id) JOIN flow_tcp_flags USING (flow_id)
