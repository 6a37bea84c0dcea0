-- uses: judged_flows
SELECT
    to_timestamp(floor(first_seen / 3600000) * 3600) AS hour_start,
    count(*) AS flows,
    count(*) FILTER (isolation_forest = -1) AS forest_anomalies,
    count(*) FILTER (autoencoder = -1) AS autoencoder_anomalies,
    100 * forest_anomalies / flows AS forest_pct,
    100 * autoencoder_anomalies / flows AS autoencoder_pct
FROM judged_flows
WHERE first_seen >= epoch_ms(TIMESTAMP '1678-01-01') AND first_seen < epoch_ms(TIMESTAMP '2262-01-01')
GROUP BY hour_start
