SELECT
    row_id,
    if(autoencoder = 1, 'normal', 'anomaly') AS verdict,
    row_number() OVER (ORDER BY autoencoder DESC, row_id) - 1 AS point_no,
    if(isfinite(autoencoder_reconstruction_error), autoencoder_reconstruction_error, NULL) AS reconstruction_error,
    (
        SELECT quantile_cont(autoencoder_reconstruction_error, 0.95)
        FROM run_predictions
        WHERE isfinite(autoencoder_reconstruction_error)
    ) AS threshold
FROM run_predictions
WHERE autoencoder IN (1, -1)
