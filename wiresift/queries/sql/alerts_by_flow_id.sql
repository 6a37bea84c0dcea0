-- uses: log_flow_events, log_alert_events
SELECT
    f.line_id,
    f.flow_id,
    count(a.line_id) AS alert_count,
    count(a.line_id) > 0 AS has_alert,
    max(severity) AS max_alert_severity,
    min(severity) AS worst_severity,
    coalesce(string_agg(DISTINCT signature, ' | ' ORDER BY signature) FILTER (signature != ''), '') AS alert_signatures
FROM log_flow_events f
LEFT JOIN log_alert_events a USING (flow_id)
GROUP BY f.line_id, f.flow_id
