-- uses: parsed_lines
SELECT
    line_id,
    TRY_CAST(regexp_extract(event ->> '$.flow_id', '^-?[0-9]+$') AS BIGINT) AS flow_id,
    CASE WHEN json_type(event, '$.src_ip') = 'VARCHAR' THEN event ->> '$.src_ip' END AS src_ip,
    coalesce(
        nullif(CASE WHEN json_type(event, '$.dest_ip') = 'VARCHAR' THEN event ->> '$.dest_ip' END, ''),
        CASE WHEN json_type(event, '$.dst_ip') = 'VARCHAR' THEN event ->> '$.dst_ip' END
    ) AS dst_ip,
    TRY_CAST(regexp_extract(event ->> '$.src_port', '^-?[0-9]+$') AS INTEGER) AS src_port,
    TRY_CAST(regexp_extract(event ->> '$.dest_port', '^-?[0-9]+$') AS INTEGER) AS dst_port,
    CASE WHEN json_type(event, '$.proto') = 'VARCHAR' THEN event ->> '$.proto' END AS proto,
    CASE WHEN json_type(event, '$.app_proto') = 'VARCHAR' THEN event ->> '$.app_proto' END AS app_proto,
    coalesce(TRY_CAST(regexp_extract(event ->> '$.flow.bytes_toserver', '^-?[0-9]+$') AS BIGINT), 0) AS bytes_toserver,
    coalesce(TRY_CAST(regexp_extract(event ->> '$.flow.bytes_toclient', '^-?[0-9]+$') AS BIGINT), 0) AS bytes_toclient,
    coalesce(TRY_CAST(regexp_extract(event ->> '$.flow.pkts_toserver', '^-?[0-9]+$') AS BIGINT), 0) AS pkts_toserver,
    coalesce(TRY_CAST(regexp_extract(event ->> '$.flow.pkts_toclient', '^-?[0-9]+$') AS BIGINT), 0) AS pkts_toclient,
    TRY_CAST(regexp_extract(event ->> '$.flow.start', '^.+T.+(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ) AS start_ts,
    TRY_CAST(regexp_extract(event ->> '$.flow.end', '^.+T.+(Z|[+-]\d\d:?\d\d)$') AS TIMESTAMPTZ) AS end_ts,
    CASE WHEN json_type(event, '$.flow.state') = 'VARCHAR' THEN event ->> '$.flow.state' END AS state,
    coalesce(
        TRY_CAST(regexp_extract(event ->> '$.flow.vlan[0]', '^-?[0-9]+$') AS INTEGER),
        TRY_CAST(regexp_extract(event ->> '$.flow.vlan', '^-?[0-9]+$') AS INTEGER)
    ) AS vlan,
    TRY_CAST(regexp_extract(event ->> '$.flow.age', '^-?[0-9]+$') AS BIGINT) AS flow_age
FROM parsed_lines
WHERE (event ->> '$.event_type') = 'flow'
