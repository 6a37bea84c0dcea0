-- uses: alerts_by_time_window, model_flags
SELECT
    model,
    count(*) AS flows,
    count(*) FILTER (flagged AND has_alert) AS anomaly_alerted,
    count(*) FILTER (flagged AND NOT has_alert) AS anomaly_unalerted,
    count(*) FILTER (NOT flagged AND has_alert) AS normal_alerted,
    count(*) FILTER (NOT flagged AND NOT has_alert) AS normal_unalerted,
    anomaly_alerted / greatest(anomaly_alerted + anomaly_unalerted, 1) AS precision_proxy,
    anomaly_alerted / greatest(anomaly_alerted + normal_alerted, 1) AS coverage_proxy
FROM model_flags JOIN alerts_by_time_window USING (row_id)
GROUP BY model
