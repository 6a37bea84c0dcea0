-- uses: alerts_by_time_window, model_flags
WITH members AS (
    SELECT row_id, model FROM model_flags WHERE flagged
    UNION ALL
    SELECT row_id, 'both' FROM model_flags GROUP BY row_id HAVING bool_and(flagged)
),
pieces AS (
    SELECT row_id, 'signature' AS kind, trim(unnest(string_split(alert_signatures, ' | ')), ' ') AS alert_text
    FROM alerts_by_time_window
    UNION ALL
    SELECT row_id, 'category', trim(unnest(string_split(alert_categories, ' | ')), ' ') FROM alerts_by_time_window
)
SELECT
    kind,
    model,
    CAST(row_number() OVER (PARTITION BY kind, model ORDER BY count(*) DESC, alert_text) AS INTEGER) AS place,
    alert_text,
    count(*) AS occurrences
FROM members JOIN pieces USING (row_id)
WHERE alert_text != '' AND NOT (kind = 'category' AND model = 'both')
GROUP BY kind, model, alert_text
QUALIFY place <= if(kind = 'signature', 20, 15)
