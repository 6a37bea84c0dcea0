-- uses: labelled_flow_features
WITH cells AS (
    SELECT feature, if(isfinite(raw), raw, NULL) AS x
    FROM (
        SELECT * EXCLUDE (sample_id, ts, destination_port, label, binary_label, attack_type)
        FROM labelled_flows JOIN labelled_flow_features USING (sample_id)
    ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(*)))
),
fills AS (
    SELECT feature, count(*) - count(x) AS filled, coalesce(median(x), 0) AS fill_value FROM cells GROUP BY feature
)
SELECT
    feature,
    filled,
    fill_value,
    avg(whole) AS mean,
    stddev_pop(whole) AS std,
    (min(whole) - mean) / if(std = 0, 1, std) AS scaled_min,
    (max(whole) - mean) / if(std = 0, 1, std) AS scaled_max
FROM (SELECT *, coalesce(x, fill_value) AS whole FROM cells JOIN fills USING (feature))
GROUP BY feature, filled, fill_value
