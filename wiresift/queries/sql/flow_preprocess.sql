-- uses: encoded_flow_cells
SELECT record_id, feature, (x - min(x) OVER same) / (max(x) OVER same - min(x) OVER same) AS value
FROM encoded_flow_cells
WINDOW same AS (PARTITION BY feature)
