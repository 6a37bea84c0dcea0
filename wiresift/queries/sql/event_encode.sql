-- uses: event_number_cells, event_text_cells
WITH numbers AS (
    SELECT line_id, field, coalesce(number, median(number) OVER (PARTITION BY field)) AS x FROM event_number_cells
),
scales AS (SELECT field, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM numbers WHERE x IS NOT NULL GROUP BY field),
sizes AS (SELECT field, count(DISTINCT text) AS size FROM event_text_cells GROUP BY field HAVING size > 0)
SELECT line_id, field, field AS feature, (x - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS value
FROM numbers JOIN scales USING (field)
UNION ALL
SELECT
    line_id,
    field,
    if(size <= 50, field || '_' || coalesce(text, 'missing'), field),
    if(size <= 50, 1, dense_rank() OVER (PARTITION BY field ORDER BY coalesce(text, 'missing')) - 1)
FROM event_text_cells JOIN sizes USING (field)
