-- uses: scored_alert_flows
SELECT
    threshold_pct,
    count(*) FILTER (score >= threshold_pct / 100 AND has_alert) AS tp,
    count(*) FILTER (score >= threshold_pct / 100 AND NOT has_alert) AS fp,
    count(*) FILTER (score < threshold_pct / 100 AND has_alert) AS fn,
    count(*) FILTER (score < threshold_pct / 100 AND NOT has_alert) AS tn,
    tp / (tp + fp + 1e-9) AS "precision",
    tp / (tp + fn + 1e-9) AS recall,
    fp / (fp + tn + 1e-9) AS fpr,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM (SELECT *, CAST(unnest(range(30, 91, 5)) AS INTEGER) AS threshold_pct FROM scored_alert_flows)
GROUP BY threshold_pct
