-- uses: alerts_by_time_window
SELECT -isolation_forest_score AS score, has_alert
FROM run_predictions JOIN alerts_by_time_window USING (row_id)
WHERE isfinite(isolation_forest_score)
