-- uses: parsed_lines
SELECT
    line_id,
    CASE WHEN json_type(event, '$.event_type') = 'VARCHAR' THEN event ->> '$.event_type' END AS event_type,
    CASE WHEN json_type(event, '$.proto') = 'VARCHAR' THEN event ->> '$.proto' END AS proto,
    CASE WHEN json_type(event, '$.src_ip') = 'VARCHAR' THEN event ->> '$.src_ip' END AS src_ip,
    CASE WHEN json_type(event, '$.dest_ip') = 'VARCHAR' THEN event ->> '$.dest_ip' END AS dest_ip,
    TRY_CAST(regexp_extract(event ->> '$.src_port', '^-?[0-9]+$') AS INTEGER) AS src_port,
    TRY_CAST(regexp_extract(event ->> '$.dest_port', '^-?[0-9]+$') AS INTEGER) AS dest_port,
    CASE WHEN json_type(event, '$.alert.signature') = 'VARCHAR'
        THEN event ->> '$.alert.signature' END AS alert_signature,
    CASE WHEN json_type(event, '$.alert.category') = 'VARCHAR' THEN event ->> '$.alert.category' END AS alert_category,
    TRY_CAST(regexp_extract(event ->> '$.alert.severity', '^-?[0-9]+$') AS INTEGER) AS alert_severity,
    TRY_CAST(regexp_extract(event ->> '$.flow.bytes_toserver', '^-?[0-9]+$') AS BIGINT) AS flow_bytes_toserver,
    TRY_CAST(regexp_extract(event ->> '$.flow.bytes_toclient', '^-?[0-9]+$') AS BIGINT) AS flow_bytes_toclient,
    TRY_CAST(regexp_extract(event ->> '$.flow.pkts_toserver', '^-?[0-9]+$') AS BIGINT) AS flow_pkts_toserver,
    TRY_CAST(regexp_extract(event ->> '$.flow.pkts_toclient', '^-?[0-9]+$') AS BIGINT) AS flow_pkts_toclient,
    CASE WHEN json_type(event, '$.http.hostname') = 'VARCHAR' THEN event ->> '$.http.hostname' END AS http_hostname,
    CASE WHEN json_type(event, '$.http.http_method') = 'VARCHAR'
        THEN event ->> '$.http.http_method' END AS http_http_method,
    TRY_CAST(regexp_extract(event ->> '$.http.status', '^-?[0-9]+$') AS INTEGER) AS http_status,
    coalesce(
        CASE WHEN json_type(event, '$.dns.query.rrname') = 'VARCHAR' THEN event ->> '$.dns.query.rrname' END,
        CASE WHEN json_type(event, '$.dns.query[0].rrname') = 'VARCHAR' THEN event ->> '$.dns.query[0].rrname' END
    ) AS dns_query_rrname,
    coalesce(
        CASE WHEN json_type(event, '$.dns.query.rrtype') = 'VARCHAR' THEN event ->> '$.dns.query.rrtype' END,
        CASE WHEN json_type(event, '$.dns.query[0].rrtype') = 'VARCHAR' THEN event ->> '$.dns.query[0].rrtype' END
    ) AS dns_query_rrtype,
    CASE WHEN json_type(event, '$.ssh.client.software_version') = 'VARCHAR'
        THEN event ->> '$.ssh.client.software_version' END AS ssh_client_software_version,
    CASE WHEN json_type(event, '$.ssh.server.software_version') = 'VARCHAR'
        THEN event ->> '$.ssh.server.software_version' END AS ssh_server_software_version
FROM parsed_lines
WHERE event IS NOT NULL
