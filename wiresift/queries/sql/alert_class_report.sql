-- uses: alert_overlap_summary
WITH counts AS (
    SELECT
        model,
        unnest(['benign', 'attack']) AS entry,
        unnest([normal_unalerted, anomaly_alerted]) AS correct,
        unnest([normal_unalerted + normal_alerted, anomaly_alerted + anomaly_unalerted]) AS answers,
        unnest([normal_unalerted + anomaly_unalerted, anomaly_alerted + normal_alerted]) AS support,
        (normal_unalerted + anomaly_alerted) / flows AS accuracy
    FROM alert_overlap_summary
),
classes AS (
    SELECT
        *,
        correct / greatest(answers, 1) AS p,
        correct / greatest(support, 1) AS r,
        if(p > 0, 2 * p * r / (p + r), 0) AS f1
    FROM counts
)
SELECT model, entry, p AS "precision", r AS recall, f1, support, accuracy FROM classes
UNION ALL
SELECT model, 'macro', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT), accuracy FROM classes GROUP BY ALL
UNION ALL
SELECT
    model, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
    CAST(sum(support) AS BIGINT), accuracy
FROM classes
GROUP BY model, accuracy
