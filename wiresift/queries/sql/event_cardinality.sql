-- uses: event_text_cells
SELECT
    field,
    count(text) AS present,
    count(DISTINCT text) AS distinct_values,
    if(count(DISTINCT text) <= 50, 'onehot', 'ordinal') AS encoder
FROM event_text_cells
GROUP BY field
