SELECT *
FROM (
    SELECT row_id, 'isolation_forest' AS model, isolation_forest_score AS x FROM run_predictions
    UNION ALL
    SELECT row_id, 'autoencoder', autoencoder_reconstruction_error FROM run_predictions
)
WHERE isfinite(x)
