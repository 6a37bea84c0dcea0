-- uses: scored_alert_flows
WITH points AS (
    SELECT
        row_number() OVER falling AS point_no,
        score AS threshold,
        CAST(sum(count(*) FILTER (has_alert)) OVER falling AS BIGINT) AS tp,
        CAST(sum(count(*) FILTER (NOT has_alert)) OVER falling AS BIGINT) AS fp
    FROM scored_alert_flows
    GROUP BY score
    WINDOW falling AS (ORDER BY score DESC)
),
rates AS (
    SELECT
        *,
        tp / nullif(max(tp) OVER (), 0) AS recall,
        fp / nullif(max(fp) OVER (), 0) AS fpr,
        tp / (tp + fp) AS "precision"
    FROM points
),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (recall + lag(recall, 1, 0) OVER along) / 2 AS area
    FROM rates
    WINDOW along AS (ORDER BY point_no)
)
SELECT * EXCLUDE (area), sum(area) OVER () AS auc FROM strips
