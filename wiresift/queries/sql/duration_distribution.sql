-- uses: judged_flows
WITH spans AS (SELECT verdict, last_seen - first_seen AS x FROM judged_flows WHERE x IS NOT NULL),
bounds AS (SELECT verdict, min(x) AS lo, max(x) AS hi FROM spans GROUP BY verdict),
binned AS (
    SELECT verdict, if(hi = lo, 0, least(50 * (x - lo) // (hi - lo), 49)) AS bin, count(*) AS flows
    FROM spans JOIN bounds USING (verdict)
    GROUP BY ALL
)
SELECT
    verdict,
    CAST(bin AS INTEGER) AS bin_no,
    (lo + bin * (hi - lo) / 50) / 1000 AS bin_low_s,
    coalesce(flows, 0) AS flows,
    (SELECT quantile_cont(x, 0.99) / 1000 FROM spans WHERE verdict = 'normal') AS normal_p99_s
FROM (SELECT *, unnest(range(50)) AS bin FROM bounds) LEFT JOIN binned USING (verdict, bin)
