-- uses: alerts_by_time_window, model_flags, finite_scores, judged_flows
WITH smallest AS (
    SELECT kmeans_cluster
    FROM run_predictions
    GROUP BY kmeans_cluster
    QUALIFY count(*) OVER () > 1 AND row_number() OVER (ORDER BY count(*), kmeans_cluster) = 1
),
findings AS (
    SELECT model, row_id FROM model_flags WHERE flagged
    UNION ALL
    SELECT 'kmeans', row_id FROM run_predictions JOIN smallest USING (kmeans_cluster)
)
SELECT
    model, row_id, x AS anomaly_score, kmeans_cluster, src_ip, dst_ip, src_port, dst_port, protocol, first_seen,
    alert_count, max_alert_severity, alert_signatures
FROM findings
JOIN judged_flows USING (row_id)
JOIN alerts_by_time_window USING (row_id)
LEFT JOIN finite_scores USING (model, row_id)
