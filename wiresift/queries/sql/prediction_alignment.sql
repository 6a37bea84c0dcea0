SELECT
    row_id,
    row_id IN (SELECT row_id FROM run_flows) AS in_flows,
    row_id IN (SELECT row_id FROM run_features) AS in_features,
    row_id IN (SELECT row_id FROM run_predictions) AS in_predictions
FROM (
    SELECT row_id FROM run_flows
    UNION ALL SELECT row_id FROM run_features
    UNION ALL SELECT row_id FROM run_predictions
)
GROUP BY row_id
HAVING count(*) < 3
