-- uses: feature_cells
SELECT a.feature_no AS feature_a, b.feature_no AS feature_b, round(nullif(corr(a.x, b.x), 'nan'), 8) AS correlation
FROM feature_cells a JOIN feature_cells b USING (row_id)
WHERE b.feature_no <= a.feature_no AND a.feature_no <= 30
GROUP BY ALL
