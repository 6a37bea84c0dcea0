-- Every usable packet with its flow, its place in it, its gap and its direction.
WITH RECURSIVE usable AS (
    SELECT
        packet_id, origin, protocol, src_ip, dst_ip, wire_length,
        coalesce(src_port, 0) AS src_port,
        coalesce(dst_port, 0) AS dst_port,
        coalesce(vlan_id, 0) AS vlan_id,
        if(protocol = 6, coalesce(tcp_flags, 0), 0) AS flags,
        CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ms,
        coalesce(src_port, 0) || ' ' || src_ip AS sender,
        coalesce(dst_port, 0) || ' ' || dst_ip AS receiver
    FROM packets
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL
),
talks AS (
    SELECT
        *,
        min(packet_id) OVER (
            PARTITION BY origin, protocol, vlan_id, least(sender, receiver), greatest(sender, receiver)
        ) AS talk
    FROM usable
),
paused AS (SELECT *, ms - lag(ms) OVER (PARTITION BY talk ORDER BY ms, packet_id) AS pause FROM talks),
bursts AS MATERIALIZED (
    SELECT *, sum(if(pause <= 120000, 0, 1)) OVER (PARTITION BY talk ORDER BY ms, packet_id) AS burst FROM paused
),
starts (talk, burst, start_ms) AS (
    SELECT talk, burst, min(ms) FROM bursts GROUP BY talk, burst
    UNION ALL
    SELECT talk, burst, min(ms) FROM starts JOIN bursts USING (talk, burst)
    WHERE ms > start_ms + 1800000
    GROUP BY talk, burst
)
SELECT
    p.*,
    first_value(packet_id) OVER flow AS flow_id,
    row_number() OVER flow AS place,
    ms - lag(ms) OVER flow AS gap,
    sender = first_value(sender) OVER flow AS from_source
FROM bursts p ASOF JOIN starts s ON p.talk = s.talk AND p.burst = s.burst AND p.ms >= s.start_ms
WINDOW flow AS (PARTITION BY p.talk, start_ms ORDER BY ms, packet_id)
