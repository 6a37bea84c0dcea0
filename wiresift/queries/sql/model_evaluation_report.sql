-- uses: alerts_by_time_window
SELECT
    count(*) AS total_flows,
    count(*) FILTER (isolation_forest = -1) AS forest_anomalies,
    count(*) FILTER (autoencoder = -1) AS autoencoder_anomalies,
    forest_anomalies / greatest(total_flows, 1) AS forest_rate,
    autoencoder_anomalies / greatest(total_flows, 1) AS autoencoder_rate,
    min(score) FILTER (isfinite(score)) AS score_min,
    max(score) FILTER (isfinite(score)) AS score_max,
    min(loss) FILTER (isfinite(loss)) AS error_min,
    max(loss) FILTER (isfinite(loss)) AS error_max,
    quantile_cont(loss, 0.95) FILTER (isfinite(loss)) AS error_threshold,
    count(DISTINCT kmeans_cluster) AS clusters,
    count(*) FILTER (isolation_forest = -1 AND autoencoder = -1) AS both_anomaly,
    count(*) FILTER (isolation_forest = autoencoder) / greatest(total_flows, 1) AS agreement_rate,
    count(*) FILTER (has_alert) AS flows_with_alerts,
    count(*) FILTER (has_alert AND isolation_forest = -1) AS forest_alerted,
    count(*) FILTER (has_alert AND autoencoder = -1) AS autoencoder_alerted,
    forest_alerted / greatest(forest_anomalies, 1) AS forest_alert_rate,
    autoencoder_alerted / greatest(autoencoder_anomalies, 1) AS autoencoder_alert_rate
FROM (SELECT *, isolation_forest_score AS score, autoencoder_reconstruction_error AS loss FROM run_predictions)
LEFT JOIN alerts_by_time_window USING (row_id)
