-- uses: distinct_payloads
WITH letters AS (SELECT line_id, string_split(payload, '') AS letters FROM distinct_payloads),
places AS (
    SELECT line_id, len(letters) AS size, generate_subscripts(letters, 1) AS i, unnest(letters) AS letter FROM letters
),
shingles AS (
    SELECT DISTINCT
        line_id,
        string_agg(letter, '') OVER (PARTITION BY line_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM places
    QUALIFY i <= greatest(size - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY line_id) AS size FROM shingles),
pairs AS (
    SELECT a.line_id, b.line_id AS earlier_line_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.run = b.run AND b.line_id < a.line_id
    GROUP BY a.line_id, b.line_id, a.size, b.size
)
SELECT *, CAST(row_number() OVER (PARTITION BY line_id ORDER BY similarity DESC, earlier_line_id) AS INTEGER) AS place
FROM pairs
WHERE similarity >= 0.5
