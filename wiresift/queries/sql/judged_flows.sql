SELECT *, if(isolation_forest = -1, 'anomaly', 'normal') AS verdict FROM run_flows JOIN run_predictions USING (row_id)
