-- uses: log_alert_events
WITH both_ways AS (
    SELECT line_id, src_ip, dst_ip, coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port
    FROM log_alert_events
    UNION
    SELECT line_id, dst_ip, src_ip, coalesce(dst_port, 0), coalesce(src_port, 0) FROM log_alert_events
),
hits AS (
    SELECT row_id, alert_ts, severity, signature, category
    FROM run_flows f
    JOIN both_ways w
        ON f.src_ip = w.src_ip AND coalesce(f.src_port, 0) = w.src_port
        AND f.dst_ip = w.dst_ip AND coalesce(f.dst_port, 0) = w.dst_port
    JOIN log_alert_events USING (line_id)
    WHERE proto = CASE protocol WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' WHEN 1 THEN 'ICMP' WHEN 58 THEN 'IPv6-ICMP' END
        AND epoch_us(alert_ts) >= (CAST(first_seen AS HUGEINT) - 5000) * 1000
        AND epoch_us(alert_ts) <= (CAST(last_seen AS HUGEINT) + 5000) * 1000
),
first_texts AS (
    SELECT row_id, kind, text, row_number() OVER (PARTITION BY row_id, kind ORDER BY min(alert_ts), text) AS place
    FROM hits UNPIVOT (text FOR kind IN (signature, category))
    WHERE text != ''
    GROUP BY row_id, kind, text
    QUALIFY place <= 5
),
lists AS (
    SELECT
        row_id,
        string_agg(text, ' | ' ORDER BY place) FILTER (kind = 'signature') AS signatures,
        string_agg(text, ' | ' ORDER BY place) FILTER (kind = 'category') AS categories
    FROM first_texts
    GROUP BY row_id
),
counts AS (SELECT row_id, count(*) AS alerts, max(severity) AS max_alert_severity FROM hits GROUP BY row_id)
SELECT
    row_id,
    coalesce(alerts, 0) AS alert_count,
    alerts IS NOT NULL AS has_alert,
    max_alert_severity,
    coalesce(signatures, '') AS alert_signatures,
    coalesce(categories, '') AS alert_categories
FROM run_flows LEFT JOIN counts USING (row_id) LEFT JOIN lists USING (row_id)
