-- uses: log_flow_events
WITH volumes AS (SELECT bytes_toserver + bytes_toclient AS x FROM log_flow_events),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM volumes HAVING count(*) > 0),
binned AS (SELECT if(hi = lo, 0, least(60 * (x - lo) // (hi - lo), 59)) AS bin FROM volumes, bounds)
SELECT
    CAST(number AS INTEGER) AS bin_no,
    lo + number * (hi - lo) / 60 AS bin_low,
    lo + (number + 1) * (hi - lo) / 60 AS bin_high,
    (SELECT count(*) FROM binned WHERE bin = number) AS flows
FROM (SELECT *, unnest(range(60)) AS number FROM bounds)
