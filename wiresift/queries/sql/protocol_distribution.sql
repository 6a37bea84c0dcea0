-- uses: judged_flows
SELECT
    verdict,
    CAST(row_number() OVER (PARTITION BY verdict ORDER BY count(*) DESC, protocol) AS INTEGER) AS place,
    protocol,
    count(*) AS flows
FROM judged_flows
WHERE protocol IS NOT NULL
GROUP BY verdict, protocol
QUALIFY place <= 10
