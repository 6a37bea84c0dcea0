-- uses: finite_scores
SELECT model, unnest([10, 95, 99]) AS pct, value_count, unnest(quantiles) AS value
FROM (
    SELECT model, count(*) AS value_count, quantile_cont(x, [0.1, 0.95, 0.99]) AS quantiles
    FROM finite_scores
    GROUP BY model
)
