-- uses: encoded_flow_cells
WITH figures AS (
    SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean, stddev_pop(x) AS std, quantile_cont(x, [0.25, 0.5, 0.75]) AS q
    FROM encoded_flow_cells
    GROUP BY feature
),
scales AS (
    SELECT
        lo,
        hi,
        unnest([1, 2, 3]) AS turn,
        unnest(['standard', 'robust', 'minmax']) AS scaler,
        unnest([mean, q[2], lo]) AS centre,
        coalesce(nullif(unnest([std, q[3] - q[1], hi - lo]), 0), 1) AS spread
    FROM figures
),
ranges AS (
    SELECT turn, scaler, min((lo - centre) / spread) AS low, max((hi - centre) / spread) AS high
    FROM scales
    GROUP BY turn, scaler
)
SELECT
    scaler,
    round(low, 9) AS min_value,
    round(high, 9) AS max_value,
    round(abs(high - if(scaler = 'minmax', 1, 0)) + abs(low), 9) AS score,
    row_number() OVER (ORDER BY score, turn) = 1 AS chosen
FROM ranges
