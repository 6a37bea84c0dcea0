-- uses: log_wide_events
SELECT line_id, field, number
FROM log_wide_events UNPIVOT INCLUDE NULLS (number FOR field IN (
    src_port AS 'src_port',
    dest_port AS 'dest_port',
    alert_severity AS 'alert.severity',
    flow_bytes_toserver AS 'flow.bytes_toserver',
    flow_bytes_toclient AS 'flow.bytes_toclient',
    flow_pkts_toserver AS 'flow.pkts_toserver',
    flow_pkts_toclient AS 'flow.pkts_toclient',
    http_status AS 'http.status'
))
