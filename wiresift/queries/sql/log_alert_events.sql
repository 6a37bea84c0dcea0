-- uses: parsed_lines
SELECT
    line_id,
    TRY_CAST(regexp_extract(event ->> '$.flow_id', '^-?[0-9]+$') AS BIGINT) AS flow_id,
    TRY_CAST(regexp_extract(event ->> '$.timestamp', '^.+T.+(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ) AS alert_ts,
    CASE WHEN json_type(event, '$.alert.signature') = 'VARCHAR' THEN event ->> '$.alert.signature' END AS signature,
    TRY_CAST(regexp_extract(event ->> '$.alert.signature_id', '^-?[0-9]+$') AS BIGINT) AS signature_id,
    CASE WHEN json_type(event, '$.alert.category') = 'VARCHAR' THEN event ->> '$.alert.category' END AS category,
    TRY_CAST(regexp_extract(event ->> '$.alert.severity', '^-?[0-9]+$') AS INTEGER) AS severity,
    CASE WHEN json_type(event, '$.src_ip') = 'VARCHAR' THEN event ->> '$.src_ip' END AS src_ip,
    coalesce(
        nullif(CASE WHEN json_type(event, '$.dest_ip') = 'VARCHAR' THEN event ->> '$.dest_ip' END, ''),
        CASE WHEN json_type(event, '$.dst_ip') = 'VARCHAR' THEN event ->> '$.dst_ip' END
    ) AS dst_ip,
    TRY_CAST(regexp_extract(event ->> '$.src_port', '^-?[0-9]+$') AS INTEGER) AS src_port,
    TRY_CAST(regexp_extract(event ->> '$.dest_port', '^-?[0-9]+$') AS INTEGER) AS dst_port,
    CASE WHEN json_type(event, '$.proto') = 'VARCHAR' THEN event ->> '$.proto' END AS proto
FROM parsed_lines
WHERE (event ->> '$.event_type') = 'alert'
