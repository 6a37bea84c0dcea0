-- uses: feature_cells
SELECT kmeans_cluster, feature_no, count(x) AS flows, coalesce(avg(x), 0) AS mean_value
FROM (SELECT *, CAST(unnest(range(1, 11)) AS INTEGER) AS feature_no FROM run_predictions)
LEFT JOIN feature_cells USING (row_id, feature_no)
GROUP BY ALL
