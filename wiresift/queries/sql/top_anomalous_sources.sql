-- uses: judged_flows
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, src_ip) AS INTEGER) AS place, src_ip, count(*) AS anomalies
FROM judged_flows
WHERE verdict = 'anomaly' AND src_ip != ''
GROUP BY src_ip
QUALIFY place <= 10
