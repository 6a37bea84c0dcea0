-- uses: finite_scores
SELECT
    row_id,
    quantile_cont(x, 0.01) OVER () AS score_offset,
    x - score_offset AS decision,
    if(x < score_offset, -1, 1) AS verdict,
    if(x < -0.5, -1, 1) AS auto_verdict
FROM finite_scores
WHERE model = 'isolation_forest'
