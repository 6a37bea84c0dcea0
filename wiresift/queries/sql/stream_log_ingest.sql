-- uses: parsed_lines
SELECT
    line_id,
    CASE
        WHEN event IS NULL THEN 'quarantine'
        WHEN (event ->> '$.event_type') = 'flow' THEN 'flows'
        WHEN (event ->> '$.event_type') = 'alert' THEN 'alerts'
        ELSE 'other'
    END AS target,
    CASE WHEN json_type(event, '$.event_type') = 'VARCHAR' THEN event ->> '$.event_type' END AS event_type,
    TRY_CAST(regexp_extract(event ->> '$.flow_id', '^-?[0-9]+$') AS BIGINT) AS flow_id,
    TRY_CAST(regexp_extract(event ->> '$.timestamp', '^.+T.+(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ) AS event_ts,
    CAST(make_timestamp(epoch_us(event_ts)) AS DATE) AS event_date
FROM parsed_lines
WHERE NOT is_blank
