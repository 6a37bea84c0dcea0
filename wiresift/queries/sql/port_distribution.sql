-- uses: judged_flows
WITH busiest AS (
    SELECT verdict, dst_port, count(*) AS flows
    FROM judged_flows
    WHERE dst_port IS NOT NULL
    GROUP BY verdict, dst_port
    QUALIFY row_number() OVER (PARTITION BY verdict ORDER BY count(*) DESC, dst_port) <= 15
)
SELECT
    dst_port,
    max(if(verdict = 'normal', flows, 0)) AS normal_flows,
    max(if(verdict = 'anomaly', flows, 0)) AS anomalous_flows
FROM busiest
GROUP BY dst_port
ORDER BY dst_port
LIMIT 15
