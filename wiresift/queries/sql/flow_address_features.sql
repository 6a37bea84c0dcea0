WITH ends AS (
    SELECT DISTINCT
        record_id,
        unnest([true, false]) AS is_source,
        unnest([src_ip, dst_ip]) AS address,
        coalesce(unnest([src_port, dst_port]), 0) AS port
    FROM flow_records
),
described AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(split_part(address, '.', 1), '^[0-9]+$') AS DOUBLE) AS a,
        TRY_CAST(regexp_extract(split_part(address, '.', 2), '^[0-9]+$') AS DOUBLE) AS b,
        if(
            len(string_split(address, '.')) = 4
                AND (a = 10 AND b >= 0 OR a = 172 AND b BETWEEN 16 AND 31 OR a = 192 AND b = 168),
            1, 0
        ) AS is_private,
        CASE WHEN port < 1024 THEN 'well_known' WHEN port < 49152 THEN 'registered' ELSE 'ephemeral' END AS category,
        if(address != '', list_sum([CAST('0x' || md5(address)[i] AS INTEGER) FOR i IN range(1, 9)]) / 120, 0) AS digest
    FROM ends
)
SELECT
    record_id,
    s.is_private AS src_is_private,
    d.is_private AS dst_is_private,
    s.is_private * d.is_private AS both_private,
    s.category AS src_port_category,
    d.category AS dst_port_category,
    s.digest AS src_ip_entropy,
    d.digest AS dst_ip_entropy
FROM described s JOIN described d USING (record_id)
WHERE s.is_source AND NOT d.is_source
