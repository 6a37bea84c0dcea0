-- uses: event_number_cells
WITH boxes AS (
    SELECT
        field,
        quantile_cont(number, 0.25) AS q1,
        quantile_cont(number, 0.5) AS median,
        quantile_cont(number, 0.75) AS q3
    FROM event_number_cells
    WHERE field IN ('src_port', 'dest_port', 'alert.severity', 'flow.bytes_toserver', 'flow.bytes_toclient')
    GROUP BY field
),
fenced AS (
    SELECT *, number BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN event_number_cells USING (field)
)
SELECT
    field, count(number) AS present, q1, median, q3,
    min(number) FILTER (inside) AS whisker_low,
    max(number) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY field, q1, median, q3
