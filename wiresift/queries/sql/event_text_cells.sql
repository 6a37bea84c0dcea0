-- uses: log_wide_events
SELECT line_id, field, text
FROM log_wide_events UNPIVOT INCLUDE NULLS (text FOR field IN (
    event_type AS 'event_type',
    proto AS 'proto',
    src_ip AS 'src_ip',
    dest_ip AS 'dest_ip',
    alert_signature AS 'alert.signature',
    alert_category AS 'alert.category',
    http_hostname AS 'http.hostname',
    http_http_method AS 'http.http_method',
    dns_query_rrname AS 'dns.query.rrname',
    dns_query_rrtype AS 'dns.query.rrtype',
    ssh_client_software_version AS 'ssh.client.software_version',
    ssh_server_software_version AS 'ssh.server.software_version'
))
