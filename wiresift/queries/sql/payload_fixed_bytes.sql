SELECT
    packet_id,
    CAST(least(octet_length(payload), 1500) AS INTEGER) AS kept_bytes,
    octet_length(payload) > 1500 AS was_cut,
    md5(unhex(rpad(hex(payload), 3000, '0'))) AS fixed_md5
FROM packets
WHERE payload IS NOT NULL
