-- uses: finite_scores
WITH both_finite AS (SELECT * FROM finite_scores QUALIFY count(*) OVER (PARTITION BY row_id) = 2),
binned AS (
    SELECT
        *,
        min(x) OVER (PARTITION BY model) AS lo,
        max(x) OVER (PARTITION BY model) AS hi,
        CAST(if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo)), 49)) AS INTEGER) AS bin
    FROM both_finite
)
SELECT
    s.bin AS score_bin,
    e.bin AS error_bin,
    count(*) AS flows,
    count(*) FILTER (isolation_forest = -1) AS forest_anomalies
FROM binned s JOIN binned e USING (row_id) JOIN run_predictions USING (row_id)
WHERE s.model = 'isolation_forest' AND e.model = 'autoencoder'
GROUP BY ALL
