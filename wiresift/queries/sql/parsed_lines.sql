-- Every log line, with its event if it is exactly one JSON object. A VARIANT keeps a repeated key's last value.
SELECT
    *,
    regexp_full_match(line_text, '[ \t\r\n]*') AS is_blank,
    CASE WHEN json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT'
        THEN CAST(CAST(TRY_CAST(line_text AS JSON) AS VARIANT) AS JSON) END AS event
FROM sensor_log
