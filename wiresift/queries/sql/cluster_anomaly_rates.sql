SELECT
    kmeans_cluster,
    count(*) AS flows,
    count(*) FILTER (isolation_forest = -1) AS anomalies,
    100 * anomalies / flows AS anomaly_pct,
    100 * (flows - anomalies) / flows AS normal_pct,
    flows / (SELECT count(*) FROM run_predictions) AS flow_share
FROM run_predictions
GROUP BY kmeans_cluster
