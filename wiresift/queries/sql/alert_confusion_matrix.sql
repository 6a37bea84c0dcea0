-- uses: alert_overlap_summary
SELECT
    model,
    unnest(['attack', 'attack', 'benign', 'benign']) AS actual,
    unnest(['attack', 'benign', 'attack', 'benign']) AS predicted,
    unnest([anomaly_alerted, normal_alerted, anomaly_unalerted, normal_unalerted]) AS flows
FROM alert_overlap_summary
