-- uses: parsed_lines
WITH found AS (
    SELECT
        line_id,
        if(json_exists(event, '$.fileinfo'), 'fileinfo', 'http') AS source,
        CASE WHEN json_type(event, '$.fileinfo.sha256') = 'VARCHAR' THEN event ->> '$.fileinfo.sha256' END AS sha256,
        if(
            source = 'fileinfo',
            CASE WHEN json_type(event, '$.fileinfo.magic') = 'VARCHAR' THEN event ->> '$.fileinfo.magic' END,
            CASE WHEN json_type(event, '$.http.request_body') = 'VARCHAR' THEN event ->> '$.http.request_body' END
        ) AS payload
    FROM parsed_lines
)
SELECT
    line_id,
    row_number() OVER (ORDER BY line_id) AS payload_no,
    source,
    sha256,
    CAST(length(payload) AS INTEGER) AS size,
    payload
FROM found
WHERE payload != ''
