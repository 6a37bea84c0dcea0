WITH labels AS (
    SELECT
        label,
        if(label ILIKE '%benign%', 0, 1) AS binary_label,
        if(label ILIKE '%benign%', 'BENIGN', label) AS attack_type,
        count(*) AS flows
    FROM labelled_flows
    WHERE label IS NOT NULL
    GROUP BY label
)
SELECT
    *,
    CAST(sum(flows) OVER (PARTITION BY attack_type) AS BIGINT) AS type_flows,
    flows / sum(flows) OVER () AS label_share,
    sum(flows * binary_label) OVER () / sum(flows) OVER () AS attack_share
FROM labels
