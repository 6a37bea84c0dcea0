-- One row per feature of each row that has exactly 32 finite ones.
SELECT row_id, CAST(generate_subscripts(features, 1) AS INTEGER) AS feature_no, unnest(features) AS x
FROM run_features
WHERE len(features) = 32 AND len([value FOR value IN features IF isfinite(value)]) = 32
