-- uses: feature_cells, model_flags
SELECT
    model,
    feature_no,
    avg(x) FILTER (NOT flagged) AS normal_mean,
    avg(x) FILTER (flagged) AS anomaly_mean,
    anomaly_mean - normal_mean AS difference
FROM feature_cells JOIN model_flags USING (row_id)
WHERE feature_no <= 15
GROUP BY model, feature_no
