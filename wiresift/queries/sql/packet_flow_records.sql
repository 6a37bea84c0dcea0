-- uses: packet_flow_meter, flow_packet_statistics, flow_tcp_flags
SELECT
    flow_id, origin, src_ip, dst_ip, src_port, dst_port, protocol, vlan_id, packets,
    bytes_src2dst + bytes_dst2src AS bytes,
    packets_src2dst, bytes_src2dst, packets_dst2src, bytes_dst2src,
    (last_seen - first_seen) / 1000 AS duration,
    duration_src2dst_ms, duration_dst2src_ms,
    packets / (duration + 1e-6) AS packet_rate,
    bytes / (duration + 1e-6) AS byte_rate,
    mean_iat, std_iat, min_iat, max_iat, mean_packet_size, std_packet_size, min_packet_size, max_packet_size,
    tcp_flags, syn_count, ack_count, fin_count, rst_count,
    'unknown' AS application_name,
    'unknown' AS application_category_name,
    packets_src2dst / (packets + 1) AS src2dst_packets_ratio,
    bytes_src2dst / (bytes + 1) AS src2dst_bytes_ratio,
    first_seen, last_seen
FROM packet_flow_meter JOIN flow_packet_statistics USING (flow_id) JOIN flow_tcp_flags USING (flow_id)
