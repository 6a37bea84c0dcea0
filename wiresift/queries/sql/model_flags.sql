SELECT row_id, 'isolation_forest' AS model, isolation_forest = -1 AS flagged FROM run_predictions
UNION ALL
SELECT row_id, 'autoencoder', autoencoder = -1 FROM run_predictions
