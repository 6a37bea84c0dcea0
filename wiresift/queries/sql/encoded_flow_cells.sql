-- The filled, encoded and non-constant features of each distinct record, before scaling.
WITH records AS (SELECT DISTINCT * EXCLUDE (origin) FROM flow_records),
numbers AS (
    SELECT record_id, name, if(isfinite(raw), raw, NULL) AS x
    FROM (
        SELECT
            record_id,
            CAST(COLUMNS(* EXCLUDE (record_id, src_ip, dst_ip, application_name, application_category_name)) AS DOUBLE)
        FROM records
    ) UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE (record_id))))
),
medians AS (SELECT name, median(x) AS fill FROM numbers GROUP BY name HAVING 2 * count(x) >= count(*)),
texts AS (
    SELECT record_id, name, text
    FROM records UNPIVOT INCLUDE NULLS (text FOR name IN (src_ip, dst_ip, application_name, application_category_name))
    QUALIFY 2 * count(text) OVER (PARTITION BY name) >= count(*) OVER (PARTITION BY name)
),
vocabulary AS (SELECT name, text AS word, count(*) AS uses FROM texts WHERE text IS NOT NULL GROUP BY name, text),
modes AS (SELECT name, first(word ORDER BY uses DESC, word) AS fill, count(*) AS words FROM vocabulary GROUP BY name),
filled AS (SELECT record_id, name, coalesce(text, fill) AS text, words FROM texts JOIN modes USING (name)),
cells AS (
    SELECT record_id, name AS feature, coalesce(x, fill) AS x FROM numbers JOIN medians USING (name)
    UNION ALL
    SELECT record_id, name || '_hash', CAST('0x' || md5(text)[1:8] AS BIGINT) % 1000 FROM filled WHERE words > 100
    UNION ALL
    SELECT record_id, name || '_' || word, if(text = word, 1, 0)
    FROM filled JOIN (SELECT * FROM vocabulary JOIN modes USING (name) WHERE words <= 100) USING (name)
)
SELECT * FROM cells QUALIFY min(x) OVER (PARTITION BY feature) < max(x) OVER (PARTITION BY feature)
