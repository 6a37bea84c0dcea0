-- uses: finite_scores
WITH bounds AS (
    SELECT
        model,
        min(x) AS lo,
        max(x) AS hi,
        if(model = 'autoencoder', quantile_cont(x, 0.95), quantile_cont(x, 0.1)) AS cut_off
    FROM finite_scores
    GROUP BY model
),
binned AS (
    SELECT model, if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo)), 49)) AS bin, count(*) AS flows
    FROM finite_scores JOIN bounds USING (model)
    GROUP BY ALL
)
SELECT
    model,
    CAST(bin AS INTEGER) AS bin_no,
    lo + bin * (hi - lo) / 50 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    coalesce(flows, 0) AS flows,
    cut_off
FROM (SELECT *, unnest(range(50)) AS bin FROM bounds) LEFT JOIN binned USING (model, bin)
