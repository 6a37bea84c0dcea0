-- uses: alerts_by_flow_id
SELECT line_id, row_number() OVER (ORDER BY line_id) AS flow_no, flow_id, alert_count
FROM alerts_by_flow_id
QUALIFY flow_no <= 100000
