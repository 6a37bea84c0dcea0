-- uses: parsed_lines
SELECT
    coalesce(log_file, 'ALL') AS log_file,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (event IS NULL AND NOT is_blank) AS malformed,
    count(*) FILTER (event_type = 'flow') AS flows,
    count(*) FILTER (event_type = 'alert') AS alerts,
    count(event) - flows - alerts AS other_events,
    count(DISTINCT flow_id) FILTER (event_type = 'alert') AS unique_alert_flows
FROM (
    SELECT
        *,
        event ->> '$.event_type' AS event_type,
        TRY_CAST(regexp_extract(event ->> '$.flow_id', '^-?[0-9]+$') AS BIGINT) AS flow_id
    FROM parsed_lines
)
GROUP BY ROLLUP (log_file)
